"""Reference SQL for the least-squares score blend."""

from creditloom.plans.sql import MATURED, gini

LINEAR_BLEND = f"""
WITH scored AS (
    SELECT label, risk_score AS r, challenger_score AS s FROM ({MATURED})
    WHERE isfinite(risk_score) AND isfinite(challenger_score)
), fit AS MATERIALIZED (
    SELECT count(*) AS cases, nullif(var_pop(r) * var_pop(s) - covar_pop(r, s) ** 2, 0) AS det,
           (covar_pop(r, label) * var_pop(s) - covar_pop(s, label) * covar_pop(r, s)) / det AS u,
           (covar_pop(s, label) * var_pop(r) - covar_pop(r, label) * covar_pop(r, s)) / det AS v,
           avg(label) - u * avg(r) - v * avg(s) AS intercept
    FROM scored
), stacked AS (
    SELECT label, unnest(['risk', 'blend']) AS name, unnest([r, intercept + u * r + v * s]) AS score
    FROM scored, fit
), ginis AS ({gini("FROM stacked", "name")})
SELECT cases, intercept, u AS risk_weight, v AS challenger_weight,
       (SELECT gini FROM ginis WHERE name = 'risk') AS risk_gini,
       (SELECT gini FROM ginis WHERE name = 'blend') AS blend_gini
FROM fit
"""
