SELECT * EXCLUDE (verdict)
FROM {{judged_candidates}}
WHERE CASE decided_by WHEN 'model' THEN verdict = 'yes' ELSE match_score >= 0.15 END
