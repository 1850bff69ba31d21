WITH pairs AS (
    SELECT decision = 'merge' AS is_true, score
    FROM verdicts
    JOIN name_similarity USING (review_id)
    WHERE decision <> 'defer'
), counted AS (
    SELECT CAST(cutoff AS INT) AS cutoff,
        (SELECT count(*) FROM pairs WHERE is_true AND score >= c.cutoff) AS true_positives,
        (SELECT count(*) FROM pairs WHERE NOT is_true AND score >= c.cutoff) AS false_positives,
        (SELECT count(*) FROM pairs WHERE is_true AND score < c.cutoff) AS false_negatives
    FROM range(50, 101) c (cutoff)
)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
FROM counted
