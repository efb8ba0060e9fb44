SELECT * FROM {{trend_onsets}}
