SELECT * EXCLUDE (tokens)
FROM {{trends_with_keywords}} ANTI JOIN {{confirmed_matches}} USING (query, trend_onset_date)
WHERE len(tokens) > 0
