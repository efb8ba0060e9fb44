WITH matches AS (SELECT * FROM {{match_candidates}} WHERE match_score >= 0.15)
SELECT * FROM {{gap_rows_of_matches}}
