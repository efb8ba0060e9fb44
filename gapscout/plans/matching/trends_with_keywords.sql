SELECT * EXCLUDE (text), {{keywords_of_text}} AS tokens FROM (SELECT *, query AS text FROM {{trend_onsets}})
