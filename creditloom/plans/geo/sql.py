"""SQL versions of the location jobs, using brute-force neighbour searches that rank all pairs."""

from creditloom.plans.sql import (
    BORROWERS,
    MATURED,
    NTC_FLAG,
    decile_edges,
    finite,
    gini,
    information_value_query,
    month,
    quantile,
)

_SQUARED_DISTANCE = (
    "((q.lat - p.lat) * (q.lat - p.lat) + (q.lon - p.lon) * (q.lon - p.lon))"
)
_GREAT_CIRCLE_KM = """2 * 6371 * asin(sqrt(sin(radians(p.lat - q.lat) / 2) ** 2
    + cos(radians(q.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - q.lon) / 2) ** 2))"""
_RADII = ("005", "010", "020", "030", "050")
_DISTINCT_CELLS = "SELECT DISTINCT grid_id FROM loan_cases WHERE grid_id IS NOT NULL"

GEO_BASE = f"""
SELECT case_id, decision_date, lat, lon, grid_id, fpd10, fpd30, fstqpd30,
       {finite("income")} AS income, product, {NTC_FLAG} AS ntc_flag
FROM ({BORROWERS}) WHERE decision_date >= DATE '2020-03-15' - 500
"""

DELINQUENCY_PANEL = """
SELECT case_id, balance_date, dpd,
       lag(dpd) OVER (PARTITION BY case_id ORDER BY balance_date) AS previous_dpd,
       coalesce(dpd > 0 AND previous_dpd <= 0, false)::INT AS newly_late,
       coalesce(dpd - previous_dpd > 27, false)::INT AS no_payment, lat, lon, grid_id
FROM (SELECT DISTINCT * FROM balances) JOIN loan_cases USING (case_id)
WHERE balance_date >= DATE '2020-03-15' - 730
  AND geo_result = 'FOUND' AND isfinite(lat) AND isfinite(lon) AND grid_id IS NOT NULL
"""

CELL_SUMMARY = f"""
SELECT grid_id, avg(lat) AS lat, avg(lon) AS lon, count(*) AS cases,
       count(*) FILTER (mature_120 = 1 AND fstqpd30 IN (0, 1)) AS labelled,
       count(*) FILTER (mature_120 = 1 AND fstqpd30 = 1) AS bads,
       bads / nullif(labelled, 0) AS bad_rate
FROM ({BORROWERS}) WHERE grid_id IS NOT NULL GROUP BY grid_id
"""


def _scored_location_ctes(first_month: str, last_month: str, query_points: str) -> str:
    """Build CTEs for the configured runs, their samples, and the scores at `query_points`."""
    return f"""
    WITH runs AS (
        SELECT *, month - performance_days AS cut
        FROM score_config, (
            SELECT m::DATE AS month
            FROM generate_series(DATE '{first_month}', DATE '{last_month}', INTERVAL 1 MONTH) months(m)
        )
    ), observed AS (
        SELECT score_name, month, sample_cap, case_id, decision_date AS day, lat, lon, grid_id,
               label, md5(case_id::TEXT) AS draw
        FROM ({BORROWERS}) UNPIVOT (
            label FOR target_label IN (fpd10, fpd30, fspd30, fstpd30, fstqpd30, fstqpd60, dpd120)
        ) JOIN runs USING (target_label)
        WHERE label IN (0, 1) AND day >= cut - observation_days AND day < cut
        UNION ALL
        SELECT score_name, month, sample_cap, case_id, balance_date AS day, lat, lon, grid_id,
               label, md5(case_id || ':' || balance_date)
        FROM ({DELINQUENCY_PANEL}) UNPIVOT (label FOR target_label IN (newly_late, no_payment))
        JOIN runs USING (target_label)
        WHERE day >= {month("cut + 1 - observation_days")} AND day < {month("cut + 2")}
    ), drawn AS MATERIALIZED (
        SELECT * FROM observed WINDOW run AS (PARTITION BY score_name, month)
        QUALIFY row_number() OVER (PARTITION BY score_name, month, label ORDER BY draw)
            <= least(sample_cap, sum(label) OVER run, sum(1 - label) OVER run)
    ), scored AS MATERIALIZED (
        SELECT score_name, month, lat, lon, avg(label) AS score, sum(label) AS hits, count(*) AS n
        FROM (
            SELECT q.*, p.label
            FROM (SELECT score_name, month, lat, lon FROM drawn UNION {query_points}) q
            JOIN drawn p USING (score_name, month) JOIN score_config USING (score_name)
            QUALIFY k >= row_number() OVER (
                PARTITION BY score_name, month, q.lat, q.lon ORDER BY {_SQUARED_DISTANCE}, case_id, day
            )
        ) GROUP BY ALL
    ), sampled_cells AS (
        SELECT score_name, month, grid_id, count(*) AS sampled, sum(hits) / sum(n) AS cell_mean
        FROM drawn JOIN scored USING (score_name, month, lat, lon) GROUP BY ALL
    )"""


def _cell_scores_query(first_month: str, last_month: str) -> str:
    centres = "SELECT score_name, month, lat, lon FROM runs, cells"
    return f"""
    WITH cells AS MATERIALIZED ({CELL_SUMMARY})
    FROM (
        {_scored_location_ctes(first_month, last_month, centres)}
        SELECT score_name, grid_id, month, coalesce(sampled, 0) AS sampled,
               coalesce(cell_mean, score, fallback_score) AS score
        FROM (FROM runs, cells)
        LEFT JOIN sampled_cells USING (score_name, month, grid_id)
        LEFT JOIN scored USING (score_name, month, lat, lon)
    )"""


def _logistic_blend(intercept: float, **weights: float) -> str:
    clipped = {name: f"least(greatest({name}, 1e-10), 1 - 1e-10)" for name in weights}
    terms = [f"{weights[name]} * ln({p} / (1 - {p}))" for name, p in clipped.items()]
    return f"1 / (1 + exp(-({intercept} + {' + '.join(terms)})))"


def _pivot_scores(scores: str, key: str) -> str:
    score_names = "fpd10 fpd10_recent fpd30 fstqpd30 newly_late_1 no_payment_1 no_payment_2".split()
    columns = ", ".join(
        f"max(score) FILTER (score_name = '{name}') AS {name}" for name in score_names
    )
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in score_names)
    return f"FROM (SELECT {key}, {columns} FROM ({scores}) GROUP BY {key}) WHERE {all_not_null}"


_EXISTING_SCORE = _logistic_blend(
    -2.7974444,
    fpd10=0.163698,
    fpd10_recent=0.189856,
    fpd30=0.133694,
    fstqpd30=0.253384,
    newly_late_1=0.138207,
    no_payment_2=0.298317,
)
_NTC_SCORE = _logistic_blend(
    -2.37891549,
    fpd10_recent=0.123364,
    fstqpd30=0.495134,
    newly_late_1=0.128352,
    no_payment_1=0.246826,
)
_CELL_SCORES = _cell_scores_query("2020-03-01", "2020-03-01")
_TREND_SCORE_NAMES = "SELECT score_name FROM score_config WHERE target_label IN ('newly_late', 'no_payment')"

CELL_DEFAULT_SCORES = (
    f"SELECT * FROM ({_CELL_SCORES}) WHERE score_name NOT IN ({_TREND_SCORE_NAMES})"
)

CELL_PAYMENT_TREND_SCORES = (
    f"SELECT * FROM ({_CELL_SCORES}) WHERE score_name IN ({_TREND_SCORE_NAMES})"
)

CURRENT_CELL_RISK = f"""
SELECT grid_id, coalesce(existing, 0.05909955379812824e0) AS score_existing,
       coalesce(ntc, 0.08894919166065231e0) AS score_ntc, existing IS NULL AS defaulted
FROM ({_DISTINCT_CELLS}) LEFT JOIN (
    SELECT grid_id, {_EXISTING_SCORE} AS existing, {_NTC_SCORE} AS ntc
    FROM ({_pivot_scores(_CELL_SCORES, "grid_id")})
) USING (grid_id)
"""

_MONTHLY_HOMES = f"""
SELECT case_id, score_name, month, lat, lon, grid_id, fallback_score
FROM ({BORROWERS}) JOIN runs ON month = {month("decision_date")}
"""
_HOME_LOCATIONS = f"SELECT score_name, month, lat, lon FROM ({_MONTHLY_HOMES})"

CASE_GEO_SCORES = f"""
{_scored_location_ctes("2019-01-01", "2020-01-01", _HOME_LOCATIONS)}
SELECT case_id, score_name, month, score AS point_score,
       coalesce(cell_mean, fallback_score) AS cell_score, cell_mean IS NULL AS used_fallback
FROM ({_MONTHLY_HOMES})
LEFT JOIN scored USING (score_name, month, lat, lon)
LEFT JOIN sampled_cells USING (score_name, month, grid_id)
"""

POINT_AND_CELL_GINI = f"""
WITH judged AS MATERIALIZED (
    SELECT scores.*, label FROM ({CASE_GEO_SCORES}) scores JOIN ({MATURED}) USING (case_id)
    WHERE month BETWEEN '2019-06-01' AND '2019-09-01'
), points AS ({gini("SELECT *, point_score AS score FROM judged", "score_name, month")}),
cells AS ({gini("SELECT *, cell_score AS score FROM judged", "score_name, month")})
SELECT score_name, month, cells.cases, cells.bads, avg(used_fallback::INT) AS fallback_share,
       points.gini AS point_gini, cells.gini AS cell_gini
FROM judged JOIN cells USING (score_name, month) LEFT JOIN points USING (score_name, month)
GROUP BY ALL
"""

COMBINED_SCORES = f"""
SELECT case_id, ntc_flag, geo_score,
       CASE ntc_flag
           WHEN 'NTC' THEN {_logistic_blend(0.69204446, risk_score=0.617087, geo_score=0.828352)}
           ELSE {_logistic_blend(2.69028934, risk_score=0.943849, geo_score=0.791181)}
       END AS combined_score,
       CASE ntc_flag
           WHEN 'NTC' THEN {_logistic_blend(-1.23188016, risk_score=0.655804)}
           ELSE {_logistic_blend(0.45331401, risk_score=0.951458)}
       END AS scaled_score,
       CASE WHEN decision_date <= '2019-05-31' THEN 1 ELSE 2 END AS batch
FROM (
    SELECT *, CASE ntc_flag WHEN 'NTC' THEN {_NTC_SCORE} ELSE {_EXISTING_SCORE} END AS geo_score
    FROM ({_pivot_scores(f"SELECT *, cell_score AS score FROM ({CASE_GEO_SCORES})", "case_id")})
    JOIN (SELECT case_id, decision_date, risk_score, {NTC_FLAG} AS ntc_flag FROM loan_cases)
    USING (case_id)
)
WHERE isfinite(risk_score) AND decision_date BETWEEN '2019-03-01' AND '2019-09-30'
"""


def _knn_query(
    query_points: str, points: str, k: int, join_condition: str = "true"
) -> str:
    """Select the `value`, distance `d` and rank `place` of the k nearest points per query `id`."""
    return f"""
    SELECT q.*, p.value, sqrt({_SQUARED_DISTANCE}) AS d,
           row_number() OVER (PARTITION BY q.id ORDER BY {_SQUARED_DISTANCE}, p.case_id) AS place
    FROM ({query_points}) q LEFT JOIN ({points}) p ON {join_condition} QUALIFY place <= {k}
    """


def _income_cases_query(percentile_start_date: str = "0001-01-01") -> str:
    with_income = f"SELECT * FROM ({BORROWERS}) WHERE isfinite(income)"
    return f"""
    SELECT case_id AS id, case_id, decision_date, {month("decision_date")} AS month, lat, lon,
           grid_id, fstqpd30, income, income AS value
    FROM ({with_income}) WHERE income < (
        SELECT {quantile("list(income ORDER BY income)", "99")}
        FROM ({with_income}) WHERE decision_date >= '{percentile_start_date}'
    )"""


_HALF_YEAR_CONDITION = (
    "p.decision_date >= q.month - 181 AND p.decision_date < q.month - 1"
)
_PREDICTION_CASES = f"""
SELECT * EXCLUDE value FROM ({_income_cases_query()}) WHERE decision_date BETWEEN '2019-01-01' AND '2019-08-31'
"""

CASE_INCOMES = f"""
SELECT case_id, month, income, avg(value) AS pred_income
FROM ({_knn_query(_PREDICTION_CASES, _income_cases_query(), 201, _HALF_YEAR_CONDITION)}) GROUP BY ALL
"""

CURRENT_CELL_INCOMES = f"""
WITH training AS (
    FROM ({_income_cases_query("2018-11-01")})
    WHERE decision_date >= DATE '2020-03-01' - 181 AND decision_date < DATE '2020-03-01' - 1
), places AS (
    SELECT 'case ' || case_id AS id, grid_id, lat, lon FROM training
    UNION ALL
    SELECT 'cell ' || grid_id, grid_id, lat, lon
    FROM ({CELL_SUMMARY}) ANTI JOIN training USING (grid_id)
)
SELECT grid_id, coalesce(estimate, 18646) AS pred_income, estimate IS NULL AS defaulted
FROM ({_DISTINCT_CELLS}) LEFT JOIN (
    SELECT grid_id, round_even(sum(value) / count(value), 0) AS estimate
    FROM ({_knn_query("FROM places", "FROM training", 201)}) GROUP BY grid_id
) USING (grid_id)
"""

INCOME_ERRORS = f"""
SELECT segment, count(*) AS cases, avg(income) AS mean_income, avg(pred_income) AS mean_predicted,
       sqrt(avg((income - pred_income) ** 2)) AS rmse, avg(abs(income - pred_income)) AS mae,
       1 - avg((income - pred_income) ** 2) / nullif(var_pop(income), 0) AS r2
FROM (
    SELECT predicted.*, unnest([
        'all', strftime(month, '%Y-%m'), CASE fstqpd30 WHEN 0 THEN 'good' WHEN 1 THEN 'bad' END
    ]) AS segment
    FROM ({CASE_INCOMES}) predicted JOIN loan_cases USING (case_id)
)
WHERE segment IS NOT NULL AND pred_income IS NOT NULL GROUP BY segment
"""


def _parse_amount(note_col: str) -> str:
    cleaned = f"replace(replace(replace(upper({note_col}), '{note_col.upper()}-', ''), 'NA', ''), ' ', '')"
    return rf"CASE WHEN regexp_full_match({cleaned}, '[0-9]+(\.[0-9]+)?') THEN {cleaned}::DOUBLE END"


_STUDY_INCOME_CASES = f"FROM ({_income_cases_query()}) WHERE decision_date BETWEEN '2018-07-01' AND '2018-12-01'"
_INCOME_CHECK_CASES = f"""
SELECT case_id AS id, lat, lon, {_parse_amount("declared_income")} AS declared,
       {_parse_amount("verified_income")} AS verified
FROM loan_cases
WHERE verified IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND grid_id IS NOT NULL
"""

INCOME_CHECKS = f"""
SELECT id AS case_id, declared, verified, avg(value) AS pred_income
FROM ({_knn_query(_INCOME_CHECK_CASES, f"{_STUDY_INCOME_CASES} AND fstqpd30 = 0", 201)}) GROUP BY ALL
"""

_JANUARY_INCOME_CASES = f"SELECT id, lat, lon, income FROM ({_income_cases_query()}) WHERE month = '2019-01-01'"

INCOME_TUNING = f"""
SELECT training, k::INT AS k, count(id) AS cases,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (FROM (VALUES ('all'), ('good_payers')) trainings(training), range(1, 1000, 100) counts(k))
LEFT JOIN (
    SELECT training, k, id, avg(value) - max(income) AS miss
    FROM (
        SELECT 'all' AS training, * FROM ({_knn_query(_JANUARY_INCOME_CASES, _STUDY_INCOME_CASES, 901)})
        UNION ALL
        SELECT 'good_payers', *
        FROM ({_knn_query(_JANUARY_INCOME_CASES, f"{_STUDY_INCOME_CASES} AND fstqpd30 = 0", 901)})
    ) JOIN range(1, 1000, 100) counts(k) ON place <= k
    GROUP BY ALL
) USING (training, k)
GROUP BY ALL
"""

_LABELLED = f"FROM ({BORROWERS}) WHERE fstqpd30 IN (0, 1)"
_YEAR_SAMPLE = f"""
SELECT case_id, lat, lon, fstqpd30 AS value
{_LABELLED} AND decision_date BETWEEN '2018-02-01' AND '2019-01-31'
QUALIFY row_number() OVER (PARTITION BY fstqpd30 ORDER BY md5(case_id::TEXT))
    <= least(sum(fstqpd30) OVER (), sum(1 - fstqpd30) OVER ())
"""
_VALIDATION = f"""
SELECT case_id AS id, lat, lon, fstqpd30 AS label
{_LABELLED} AND decision_date BETWEEN '2019-02-01' AND '2019-03-31'
"""
_INVERSE_DISTANCE_WEIGHT = (
    "CASE WHEN min(d) OVER (PARTITION BY id) = 0 THEN (d = 0)::DOUBLE ELSE 1 / d END"
)

WEIGHTED_SCORES = f"""
SELECT id AS case_id, avg(value) AS uniform_score, sum(w * value) / sum(w) AS inverse_score,
       sum(exp(-d * d / 2) * value) / nullif(sum(exp(-d * d / 2)), 0) AS gaussian_score,
       max(d) AS radius
FROM (SELECT *, {_INVERSE_DISTANCE_WEIGHT} AS w FROM ({_knn_query(_VALIDATION, _YEAR_SAMPLE, 400)})) GROUP BY id
"""

_TUNED_SCORES = f"""
FROM (
    SELECT id, label, k, avg(value) AS uniform,
           sum(w * value ORDER BY place) / sum(w ORDER BY place) AS inverse
    FROM (SELECT *, {_INVERSE_DISTANCE_WEIGHT} AS w FROM ({_knn_query(_VALIDATION, _YEAR_SAMPLE, 991)}))
    JOIN range(1, 1000, 10) counts(k) ON place <= k GROUP BY ALL
) UNPIVOT (score FOR weighting IN (uniform, inverse))
"""

RISK_TUNING = f"""
SELECT k::INT AS k, weighting, (SELECT count(*) FROM ({_VALIDATION})) AS cases,
       (gini + 1) / 2 AS auc
FROM (FROM range(1, 1000, 10) counts(k), (VALUES ('uniform'), ('inverse')) weightings(weighting))
LEFT JOIN ({gini(_TUNED_SCORES, "k, weighting")}) USING (k, weighting)
"""

_BACKTEST_SCORES = f"""
SELECT test, id, label, avg(value) AS score
FROM ({_knn_query("FROM homes", "FROM drawn", 400, "q.test = p.test")})
WHERE place <= k GROUP BY ALL
"""

WINDOW_BACKTEST = f"""
WITH settings(study, run, first_day, last_day, k, first_test, last_test) AS (
    SELECT 'ageing', n, DATE '2018-01-01', DATE '2018-12-31', 400, n, n FROM range(1, 6) runs(n)
    UNION ALL
    SELECT 'span', n, make_date(2018, n, 1), DATE '2019-01-01', 51, 6, 8 FROM range(1, 9) runs(n)
    UNION ALL
    SELECT 'early_label', 1, DATE '2019-01-01', DATE '2019-04-21', 51, 6, 8
), tests AS (
    SELECT *, study || run AS test FROM settings
), drawn AS (
    SELECT test, case_id, lat, lon, if(study = 'early_label', fpd10, fstqpd30) AS value
    FROM ({BORROWERS}) JOIN tests ON decision_date BETWEEN first_day AND last_day
    WHERE value IN (0, 1) WINDOW own AS (PARTITION BY test)
    QUALIFY row_number() OVER (PARTITION BY test, value ORDER BY md5(case_id::TEXT))
        <= least(200000, sum(value) OVER own, sum(1 - value) OVER own)
), homes AS (
    SELECT test, test || ' ' || case_id AS id, k, lat, lon, fstqpd30 AS label
    FROM ({_LABELLED}) JOIN tests
    ON year(decision_date) = 2019 AND month(decision_date) BETWEEN first_test AND last_test
)
SELECT study, run::INT AS run,
       (SELECT count(*) FROM drawn WHERE drawn.test = tests.test) AS sampled,
       (SELECT count(*) FROM homes WHERE homes.test = tests.test) AS tested, gini
FROM tests LEFT JOIN ({gini(_BACKTEST_SCORES, "test")}) USING (test)
"""

SEGMENT_BACKTEST = f"""
WITH settings(target, first_day, ntc_k, others_k) AS (
    VALUES ('fpd10', DATE '2018-04-22', 211, 161), ('fpd30', DATE '2018-04-01', 146, 66),
           ('fspd30', DATE '2018-03-01', 201, 136), ('fstpd30', DATE '2018-02-01', 291, 166),
           ('fstqpd30', DATE '2018-01-01', 351, 266)
), tests AS (
    SELECT segment, target, segment || target AS test, if(segment = 'NTC', ntc_k, others_k) AS k,
           first_day, first_day + if(target = 'fpd10', 364, 365) AS last_day
    FROM settings, (VALUES ('NTC'), ('Others')) segments(segment)
), members AS (
    SELECT *, CASE target WHEN 'fpd10' THEN fpd10 WHEN 'fpd30' THEN fpd30 WHEN 'fspd30' THEN fspd30
                          WHEN 'fstpd30' THEN fstpd30 ELSE fstqpd30 END AS outcome
    FROM ({BORROWERS}) JOIN tests ON segment = {NTC_FLAG}
), drawn AS (
    SELECT test, case_id, lat, lon, outcome AS value FROM members
    WHERE value IN (0, 1) AND decision_date BETWEEN first_day AND last_day
    WINDOW own AS (PARTITION BY test)
    QUALIFY row_number() OVER (PARTITION BY test, value ORDER BY md5(case_id::TEXT))
        <= least(sum(value) OVER own, sum(1 - value) OVER own)
), homes AS (
    SELECT test, test || ' ' || case_id AS id, k, lat, lon, fstqpd30 AS label, outcome FROM members
    WHERE label IN (0, 1) AND decision_date BETWEEN '2019-06-01' AND '2019-08-31'
), scored AS MATERIALIZED ({_BACKTEST_SCORES}), by_target AS (
    SELECT test, outcome AS label, score FROM scored JOIN homes USING (test, id)
)
SELECT segment, target, k, (SELECT count(*) FROM drawn WHERE drawn.test = tests.test) AS sampled,
       (SELECT count(*) FROM homes WHERE homes.test = tests.test) AS tested,
       late.gini, own.gini AS target_gini
FROM tests LEFT JOIN ({gini("FROM scored", "test")}) late USING (test)
LEFT JOIN ({gini("FROM by_target", "test")}) own USING (test)
"""

_REPORT_KEYS = "segment, period, score_name"

LOCATION_SCORE_REPORT = f"""
WITH combined AS MATERIALIZED (
    SELECT case_id, ntc_flag, geo_score, combined_score, risk_score, fstqpd30 AS label,
           decision_date
    FROM ({COMBINED_SCORES}) JOIN loan_cases USING (case_id) WHERE label IN (0, 1)
), judged AS MATERIALIZED (
    SELECT {_REPORT_KEYS}, label, round(score, 10) AS score
    FROM combined JOIN (
        SELECT case_id, score_name, cell_score AS score FROM ({CASE_GEO_SCORES})
        UNION ALL
        SELECT case_id, score_name, score
        FROM combined UNPIVOT (score FOR score_name IN (geo_score, combined_score, risk_score))
    ) USING (case_id),
    unnest(['all', ntc_flag]) segments(segment),
    unnest(['all', strftime(decision_date, '%Y-%m')]) periods(period)
    WHERE segment <> 'Others'
), bins AS (
    SELECT {_REPORT_KEYS}, len([edge FOR edge IN edges IF edge < score]) AS bin,
           avg(label) AS rate, sum(label) AS b, sum(1 - label) AS g
    FROM judged JOIN (
        SELECT {_REPORT_KEYS}, {decile_edges("score")} AS edges FROM judged GROUP BY {_REPORT_KEYS}
    ) USING ({_REPORT_KEYS})
    GROUP BY {_REPORT_KEYS}, bin
), gaps AS (
    SELECT *, sum(b) OVER down / nullif(sum(b) OVER own, 0)
              - sum(g) OVER down / nullif(sum(g) OVER own, 0) AS gap
    FROM bins WINDOW own AS (PARTITION BY {_REPORT_KEYS}),
                     down AS (PARTITION BY {_REPORT_KEYS} ORDER BY bin DESC)
)
SELECT {_REPORT_KEYS}, cases, bads, gini, 100 * max(gap) AS ks,
       CASE WHEN gini IS NOT NULL THEN arg_max(rate, bin) / (bads / cases) END AS top_lift
FROM gaps JOIN ({gini("FROM judged", _REPORT_KEYS)}) USING ({_REPORT_KEYS})
GROUP BY {_REPORT_KEYS}, cases, bads, gini
"""

_HOMES = "SELECT * FROM loan_cases WHERE isfinite(lat) AND isfinite(lon)"
_STORE_DISTANCES = f"""
SELECT case_id,
       row_number() OVER (PARTITION BY case_id ORDER BY {_SQUARED_DISTANCE}, p.store_id) AS place,
       p.store_id, q.store_id = p.store_id AS used, sqrt({_SQUARED_DISTANCE}) AS degrees,
       {_GREAT_CIRCLE_KM} AS great_circle_km,
       111.319 * sqrt(
           (q.lat - p.lat) ** 2 + ((q.lon - p.lon) * cos(radians((q.lat + p.lat) / 2))) ** 2
       ) AS flat_km
FROM ({_HOMES}) q, (FROM stores WHERE isfinite(lat) AND isfinite(lon)) p
"""


def _counts_by_radius(prefix: str, distance_expr: str) -> str:
    return ", ".join(
        f"count(*) FILTER ({distance_expr} < 0.{r}e0) AS {prefix}_{r}" for r in _RADII
    )


NEAREST_STORES = f"""
SELECT case_id, place::INT AS store_rank, store_id, degrees, great_circle_km, flat_km
FROM ({_STORE_DISTANCES}) WHERE place <= 5
"""

STORE_PROXIMITY = f"""
SELECT case_id, max(store_id) FILTER (place = 1) AS nearest_store_id,
       max(place) FILTER (used) AS store_rank,
       max(great_circle_km) FILTER (place = 1) AS nearest_km,
       max(great_circle_km) FILTER (used) AS used_km,
       used_km / nullif(nearest_km, 0) AS distance_ratio, {_counts_by_radius("stores", "degrees")}
FROM (SELECT case_id FROM ({_HOMES})) LEFT JOIN ({_STORE_DISTANCES}) USING (case_id)
GROUP BY case_id
"""

CUSTOMER_DENSITY = f"""
SELECT q.case_id, {_counts_by_radius("cases", f"sqrt({_SQUARED_DISTANCE})")}
FROM ({_HOMES}) q JOIN ({_HOMES}) p ON p.lat BETWEEN q.lat - 0.06 AND q.lat + 0.06
GROUP BY q.case_id
"""

STORE_FEATURE_POWER = f"""
WITH long AS MATERIALIZED (
    FROM (
        SELECT label, COLUMNS('store_rank|_km|distance_ratio|stores_|cases_')::DOUBLE
        FROM ({STORE_PROXIMITY}) JOIN ({CUSTOMER_DENSITY}) USING (case_id)
        JOIN ({MATURED}) USING (case_id) WHERE distance_ratio <> 0
    ) UNPIVOT (score FOR feature IN (COLUMNS(* EXCLUDE label)))
), binned AS (
    SELECT feature, label, len([edge FOR edge IN edges IF edge < score]) AS bin
    FROM long JOIN (SELECT feature, {decile_edges("score")} AS edges FROM long GROUP BY feature)
    USING (feature)
)
SELECT feature, cases, bins, iv, gini
FROM ({gini("FROM long", "feature")})
JOIN ({information_value_query("FROM binned", "feature")}) USING (feature)
"""
