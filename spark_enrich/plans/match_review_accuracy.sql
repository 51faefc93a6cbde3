-- Confusion counts, precision and recall of exact lower-case name equality against reviews.
WITH p AS (
  SELECT coalesce(lower(company_title) = lower(org_name), false) AS predicted, is_match FROM match_reviews
), c AS (
  SELECT count(*) FILTER (WHERE predicted AND is_match) AS tp,
         count(*) FILTER (WHERE predicted AND NOT is_match) AS fp,
         count(*) FILTER (WHERE NOT predicted AND is_match) AS fn,
         count(*) FILTER (WHERE NOT predicted AND NOT is_match) AS tn
  FROM p
)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
