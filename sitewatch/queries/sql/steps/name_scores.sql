-- The weighted ratio: the best of many weighted comparisons of two texts x and y.
WITH worded AS (
    SELECT a, b, greatest(length(a), length(b)) / least(length(a), length(b)) AS r,
        list_sort(regexp_extract_all(a, '[^\pZ\x09-\x0d\x1c-\x1f\x85]+')) AS words_a,
        list_sort(regexp_extract_all(b, '[^\pZ\x09-\x0d\x1c-\x1f\x85]+')) AS words_b,
        list_sort(list_intersect(words_a, words_b)) AS shared,
        list_sort(list_distinct([w FOR w IN words_a IF NOT list_contains(words_b, w)])) AS only_a,
        list_sort(list_distinct([w FOR w IN words_b IF NOT list_contains(words_a, w)])) AS only_b
    FROM name_pairs
    WHERE a <> '' AND b <> ''
), joined AS (
    SELECT a, b, r,
        array_to_string(words_a, ' ') AS sorted_a, array_to_string(words_b, ' ') AS sorted_b,
        array_to_string(shared, ' ') AS common,
        array_to_string(shared || only_a, ' ') AS set_a,
        array_to_string(shared || only_b, ' ') AS set_b
    FROM worded
), sliding AS (
    SELECT a, b, unnest(if(r <= 8, [180, 180, 171, 171], [120, 120, 114, 114])) AS weight,
        unnest([a, b, sorted_a, sorted_b]) AS x, unnest([b, a, sorted_b, sorted_a]) AS y
    FROM joined
    WHERE r >= 1.5
), comparisons AS (
    SELECT a, b, 200 AS weight, a AS x, b AS y FROM joined
    UNION
    SELECT a, b, 190,
        unnest([sorted_a, common, common, set_a]), unnest([sorted_b, set_a, set_b, set_b])
    FROM joined WHERE r < 1.5
    UNION
    SELECT a, b, if(r <= 8, 171, 114), common, common FROM joined WHERE r >= 1.5
    UNION
    SELECT a, b, weight, x,
        unnest([y[greatest(stop - length(x) + 1, 1):stop]
                FOR stop IN range(1, length(x) + length(y))])
    FROM sliding WHERE length(x) <= length(y)
), measured AS (
    -- Item k + 1 of ends is the shortest prefix of y that shares k letters with x so far.
    SELECT a, b, weight, length(x) + length(y) AS total,
        len(list_reduce(
            [[i] FOR i IN range(1, length(x) + 1)],
            lambda ends, letter: list_filter(
                [least(ends[k + 1], ends[k] + nullif(instr(y[ends[k] + 1:], x[letter[1]]), 0))
                 FOR k IN range(len(ends) + 1)],
                lambda found: found IS NOT NULL),
            [0::BIGINT])) - 1 AS subsequence
    FROM comparisons
    WHERE x <> '' AND y <> ''
)
SELECT a, b, max(weight * subsequence / total) AS score
FROM measured
GROUP BY a, b
