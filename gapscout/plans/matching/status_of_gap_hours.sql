-- An expression: the status that the column "gap_hours" earns.
CASE WHEN gap_hours < -72 THEN 'ahead_of_trend'
    WHEN gap_hours < -24 THEN 'proactive'
    WHEN gap_hours < 0 THEN 'same_day_before'
    WHEN gap_hours <= 24 THEN 'within_24h'
    WHEN gap_hours <= 72 THEN 'within_3_days'
    WHEN gap_hours <= 168 THEN 'within_week'
    ELSE 'late' END
