"""DuckDB SQL equivalents of the exact queries on numeric text files."""

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

PARSED_LINES = f"""(
    WITH cut AS (
        SELECT *, CASE WHEN dataset <> 'points' THEN split_part(line, ',', 1) END AS head,
            string_split(regexp_replace(line[coalesce(len(head) + 2, 1):], ' $', ''), ' ') AS fields
        FROM text_lines
        WHERE dataset IN ('points', 'regression', 'descriptors_train', 'descriptors_test')
    ), checked AS (
        SELECT *,
            len(fields) = CASE dataset WHEN 'points' THEN 3 WHEN 'regression' THEN 8 ELSE 128 END
            AND (dataset IN ('points', 'regression') OR head IN ('0', '1', '2'))
            AND list_bool_and(list_transform(
                list_append(fields, coalesce(head, '0')),
                lambda f: regexp_full_match(f, '{_NUMBER}') AND isfinite(TRY_CAST(f AS DOUBLE))
            )) AS ok
        FROM cut
    )
    SELECT file_path, line_no, dataset, ok, CASE WHEN ok THEN TRY_CAST(head AS DOUBLE) END AS label,
        CASE WHEN ok THEN TRY_CAST(fields AS DOUBLE[]) END AS features
    FROM checked
)"""

NAIVE_BAYES_SCORES = f"""
WITH cells AS (
    SELECT dataset, file_path, line_no, label::INT AS label,
        generate_subscripts(features, 1) AS j, unnest(features) AS x
    FROM {PARSED_LINES}
    WHERE dataset LIKE 'descriptors%' AND list_min(features) >= 0
), model AS (
    SELECT label AS prediction, j,
        ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY j)) AS log_prior,
        ln((sum(x) + 1) / sum(sum(x) + 1) OVER (PARTITION BY label)) AS log_share
    FROM cells WHERE dataset = 'descriptors_train'
    GROUP BY label, j
)
SELECT file_path, line_no, label, prediction, min(log_prior) + sum(x * log_share) AS log_score
FROM cells JOIN model USING (j)
WHERE dataset = 'descriptors_test'
GROUP BY file_path, line_no, label, prediction
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY log_score DESC, prediction) = 1
"""

STOPPING_LINE_FIT_JOB = f"""
WITH lines AS (
    SELECT file_path, line_no, string_split(line, ',') AS fields
    FROM text_lines WHERE dataset = 'stopping'
), picked AS (
    SELECT file_path, body.line_no,
        body.fields[list_position(head.fields, 'speed')] AS speed,
        body.fields[list_position(head.fields, 'dist')] AS dist,
        TRY_CAST(speed AS DOUBLE) AS x, TRY_CAST(dist AS DOUBLE) AS y
    FROM lines body JOIN lines head USING (file_path)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(head.fields)
), observations AS (
    SELECT file_path, x, y,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 200 AS trains
    FROM picked
    WHERE regexp_full_match(speed, '{_NUMBER}') AND isfinite(x)
        AND regexp_full_match(dist, '{_NUMBER}') AND isfinite(y)
), fits AS (
    SELECT file_path, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM observations WHERE trains
    GROUP BY file_path HAVING count(DISTINCT x) > 1
), sums AS (
    SELECT file_path, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
        slope, intercept,
        sum((slope * x + intercept - y) ** 2) FILTER (trains) AS train_sse,
        sum((slope * x + intercept - y) ** 2) FILTER (NOT trains) AS test_sse
    FROM (SELECT DISTINCT file_path FROM lines)
    LEFT JOIN observations USING (file_path) LEFT JOIN fits USING (file_path)
    GROUP BY file_path, slope, intercept
)
SELECT file_path, n_train, n_test, slope, intercept, train_sse / (2 * n_train) AS train_cost,
    test_sse / (2 * n_test) AS test_cost, test_sse, abs(train_cost - test_cost) AS cost_gap
FROM sums
"""
