"""The monitoring reports in SQL."""

from creditloom.plans.sql import MATURED, decile_edges, finite, gini, month, quantile

_SCORED = f"SELECT *, risk_score AS score FROM ({MATURED}) WHERE isfinite(risk_score)"
_POPULATIONS = """
SELECT risk_score AS score, if(decision_date < '2020-01-01', 'baseline', 'new') AS population
FROM loan_cases WHERE isfinite(risk_score)
"""

MONTHLY_GINI = f"""
SELECT month, cases, bads, bads / cases AS bad_rate, gini
FROM ({gini(f"SELECT *, {month('decision_date')} AS month FROM ({_SCORED})", "month")})
"""

MATURE_GINI = f"""
WITH checks AS (
    SELECT segment, {month("decision_date")} AS month, target, score_name,
           decision_date <= DATE '2020-04-15' - wait AS waited,
           [fpd30, fspd30, fstpd30, fstqpd30][wait // 30 - 1] AS label,
           if(score_name = 'risk_score', risk_score, challenger_score) AS score
    FROM loan_cases, (VALUES ('all'), ('NTC')) segments(segment),
         (VALUES ('fpd30', 60), ('fspd30', 90), ('fstpd30', 120), ('fstqpd30', 150))
             targets(target, wait),
         (VALUES ('risk_score'), ('challenger_score')) scores(score_name)
    WHERE lower(decision) = 'approved' AND (segment = 'all' OR bureau_score < 300)
)
SELECT segment, month, target, score_name, mature, coalesce(cases, 0) AS cases,
       coalesce(bads, 0) AS bads, if(mature, 100 * gini, NULL) AS gini_points
FROM (SELECT segment, month, target, score_name, bool_or(waited) AS mature FROM checks GROUP BY ALL)
LEFT JOIN ({gini("FROM checks", "segment, month, target, score_name")})
USING (segment, month, target, score_name)
"""

ROC_CURVE = f"""
SELECT score AS threshold, (sum(sum(label)) OVER above)::BIGINT AS true_positives,
       (sum(sum(1 - label)) OVER above)::BIGINT AS false_positives,
       true_positives / nullif(sum(sum(label)) OVER (), 0) AS tpr,
       false_positives / nullif(sum(sum(1 - label)) OVER (), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision
FROM ({_SCORED}) GROUP BY score WINDOW above AS (ORDER BY score DESC)
"""

CUTOFF_SUMMARY = f"""
SELECT first(threshold ORDER BY round(tpr - fpr, 13) DESC, threshold DESC) AS best_cutoff,
       max(tpr - fpr) AS best_gap,
       first(threshold ORDER BY round(abs(tpr + fpr - 1), 13), threshold DESC) AS balanced_cutoff,
       sum((fpr - last_fpr) * (tpr + last_tpr) / 2) AS roc_auc,
       sum((tpr - last_tpr) * precision) AS average_precision,
       sum((tpr - last_tpr) * (precision + last_precision) / 2) AS pr_area
FROM (
    SELECT *, lag(tpr, 1, 0) OVER down AS last_tpr, lag(fpr, 1, 0) OVER down AS last_fpr,
           lag(precision, 1, 1) OVER down AS last_precision
    FROM ({ROC_CURVE}) WHERE tpr + fpr IS NOT NULL WINDOW down AS (ORDER BY threshold DESC)
)
"""

LIFT_TABLE = f"""
SELECT *, ks IS NOT NULL AND row_number() OVER (ORDER BY round(ks, 11) DESC, decile) = 1
       AS is_ks_peak
FROM (
    SELECT *, sum(cases) OVER so_far / sum(cases) OVER () AS cum_case_share,
           sum(bads) OVER so_far / nullif(sum(bads) OVER (), 0) AS cum_bad_share,
           sum(goods) OVER so_far / nullif(sum(goods) OVER (), 0) AS cum_good_share,
           bads / nullif(sum(bads) OVER (), 0) / (cases / sum(cases) OVER ()) AS lift,
           cum_bad_share / cum_case_share AS cum_lift, 100 * (cum_bad_share - cum_good_share) AS ks
    FROM (
        SELECT (10 * place // total + 1)::INT AS decile, min(score) AS min_score,
               max(score) AS max_score, count(*) AS cases, sum(label)::BIGINT AS bads,
               sum(1 - label)::BIGINT AS goods
        FROM (
            SELECT *, row_number() OVER (ORDER BY score DESC, case_id) - 1 AS place,
                   count(*) OVER () AS total
            FROM ({_SCORED})
        ) GROUP BY decile
    ) WINDOW so_far AS (ORDER BY decile)
)
"""

DECILE_CAPTURE = f"""
SELECT row_number() OVER (ORDER BY min(score))::INT AS bin, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, count(*) AS cases,
       sum(label)::BIGINT AS bads, avg(label) AS bad_rate,
       sum(label) / nullif(sum(sum(label)) OVER (), 0) AS captured
FROM ({_SCORED}), (SELECT {decile_edges("score")} AS edges FROM ({_SCORED}))
GROUP BY len([edge FOR edge IN edges IF edge < score])
"""

CONFUSION_AND_LOG_LOSS = f"""
WITH long AS (
    SELECT score_name, label, score, least(greatest(score, 1e-15), 1 - 1e-15) AS p
    FROM ({MATURED}) UNPIVOT (score FOR score_name IN (risk_score, challenger_score))
    WHERE isfinite(score)
)
SELECT score_name, cutoff, count(*) FILTER (score > cutoff AND label = 1) AS true_positives,
       count(*) FILTER (score > cutoff AND label = 0) AS false_positives,
       count(*) FILTER (score <= cutoff AND label = 1) AS false_negatives,
       count(*) FILTER (score <= cutoff AND label = 0) AS true_negatives,
       -avg(ln(if(label = 1, p, 1 - p))) AS log_loss
FROM long JOIN (
    SELECT score_name, {quantile("list(score ORDER BY score)", "95")} AS cutoff
    FROM long GROUP BY score_name
) USING (score_name)
GROUP BY score_name, cutoff
"""


def _equal_width_bin(num_bins: int) -> str:
    return f"if(lo = hi, 1, least({num_bins}, floor((score - lo) / (hi - lo) * {num_bins}) + 1))"


SCORE_HISTOGRAM = f"""
WITH span AS (SELECT min(score) AS lo, max(score) AS hi FROM ({_SCORED}) HAVING count(*) > 0)
SELECT bin::INT AS bin, lo + (hi - lo) * (bin - 1) / 20 AS lower_edge,
       lo + (hi - lo) * bin / 20 AS upper_edge, count(label) AS cases,
       count(*) FILTER (label = 1) AS bads, avg(label) AS bad_rate
FROM (FROM span, range(1, 21) bins(bin))
LEFT JOIN (SELECT label, {_equal_width_bin(20)} AS bin FROM ({_SCORED}), span) USING (bin)
GROUP BY ALL
"""

STABILITY_INDEX = f"""
WITH counts AS (
    SELECT bin::INT AS bin, lo + (hi - lo) * bin / 10 AS upper_edge, population,
           count(*) FILTER (score BETWEEN lo AND hi AND {_equal_width_bin(10)} = bin) AS cases,
           if(cases = 0, 0.001, cases / count(*)) AS share,
           count(*) FILTER (score NOT BETWEEN lo AND hi) AS outside
    FROM ({_POPULATIONS}), range(1, 11) bins(bin), (
        SELECT min(score) AS lo, max(score) AS hi
        FROM ({_POPULATIONS}) WHERE population = 'baseline'
    )
    GROUP BY bin, lo, hi, population
)
SELECT bin, b.upper_edge, b.cases AS base_cases, n.cases AS new_cases, b.share AS base_share,
       n.share AS new_share, (n.share - b.share) * ln(n.share / b.share) AS contribution,
       sum(contribution) OVER () AS psi, n.outside AS out_of_range
FROM counts b JOIN counts n USING (bin) WHERE b.population = 'baseline' AND n.population = 'new'
"""

SCORE_DENSITY = f"""
SELECT population, j::INT AS grid_point, x AS score, bandwidth,
       avg(exp(-pow((x - centres.score) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi())
       AS density
FROM ({_POPULATIONS}) centres JOIN (
    SELECT population, stddev_samp(score) * pow(count(*), -0.2) AS bandwidth
    FROM ({_POPULATIONS}) GROUP BY population HAVING count(DISTINCT score) > 1
) USING (population), (
    SELECT j, lo + (hi - lo) * j / 99 AS x
    FROM range(100) grid(j), (SELECT min(score) AS lo, max(score) AS hi FROM ({_POPULATIONS}))
)
GROUP BY population, j, x, bandwidth
"""

_TEXT_COLUMNS = "phone, product, decision, geo_result, declared_income, verified_income"

COLUMN_PROFILE = f"""
SELECT column_name, 'number' AS kind, count(x) AS filled, count(*) - count(x) AS missing,
       avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS maximum
FROM (
    SELECT column_name, {finite("raw")} AS x
    FROM (
        SELECT COLUMNS(* EXCLUDE (case_id, client_id, grid_id, store_id, decision_date, {_TEXT_COLUMNS}))
        FROM loan_cases
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
) GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, sum(known)::BIGINT AS filled, sum(n - known)::BIGINT AS missing,
       nullif(count(x), 0) AS distinct_values, first(x ORDER BY known DESC, x) AS top_value,
       nullif(max(known), 0) AS top_count
FROM (
    SELECT column_name, x, count(*) AS n, count(x) AS known
    FROM loan_cases UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_TEXT_COLUMNS})) GROUP BY ALL
) GROUP BY column_name
"""

_CORRELATION_COLUMNS = (
    "fpd10 fpd30 fspd30 fstpd30 fstqpd30 fstqpd60 risk_score challenger_score".split()
)

LABEL_CORRELATIONS = f"""
WITH long AS (
    SELECT case_id, name, x FROM loan_cases UNPIVOT (x FOR name IN ({", ".join(_CORRELATION_COLUMNS)}))
    WHERE decision_date <= '2019-07-01' AND isfinite(x)
)
SELECT column_a, column_b, coalesce(cases, 0) AS cases, {finite("pearson")} AS correlation
FROM (FROM unnest({_CORRELATION_COLUMNS}) firsts(column_a), unnest({_CORRELATION_COLUMNS}) seconds(column_b))
LEFT JOIN (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS cases, corr(a.x, b.x) AS pearson
    FROM long a JOIN long b USING (case_id) GROUP BY ALL
) USING (column_a, column_b)
"""
