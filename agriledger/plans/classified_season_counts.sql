-- Classified master rows per non-null season.
SELECT season, count(*) AS row_count FROM classified_master WHERE season IS NOT NULL GROUP BY season
