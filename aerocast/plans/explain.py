"""Feature attribution of forecasts.

Linear champions: the exact additive attribution of a prediction against a
background of recent rows is ``coef_i * (z_i(row) - mean z_i(background))``
(the Shapley values of a linear model with independent inputs).  It is
computed for every ready series at once with aggregations and array
expressions: one row of background means per series, then one exploded
row per model input.  The top inputs are picked by sorting a 29-element
array inside each row, so ranking needs no shuffle.

Tree champions: see :mod:`aerocast.plans.tree_shap`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast import session
from aerocast.config import (ATTRIBUTION_BACKGROUND_ROWS, ATTRIBUTION_HORIZON, ATTRIBUTION_TOP,
                             BASE_INPUTS, KEY, TS)
from aerocast.operators import series as ops
from aerocast.plans import features as fe
from aerocast.plans import registry
from aerocast.sources.tables import Tables


def background_summary(readings: DataFrame, rows: int = ATTRIBUTION_BACKGROUND_ROWS) -> DataFrame:
    """Per series: the newest serving row and the mean of each input over
    its newest ``rows`` serving grid rows (NULLs left out of the mean)."""
    sf = fe.serving_feature_rows(readings)
    bg = ops.newest_rows(sf, rows)
    newest = F.max_by(F.struct(*[F.col(c) for c in [TS] + BASE_INPUTS]), F.col(TS))
    return bg.groupBy(KEY).agg(newest.alias("row"), *[F.avg(c).alias(f"bg_{c}") for c in BASE_INPUTS])


def linear_attributions(summary: DataFrame, champion: registry.Champion,
                        horizon: int = ATTRIBUTION_HORIZON) -> DataFrame:
    """One row per (series, model input): value, impact, position 1..n.

    Series whose newest row misses an input give no rows.
    """
    if not champion.is_linear:
        raise ValueError(f"{champion.bucket} champion ({champion.algorithm}) is not linear")
    complete = F.lit(True)
    for c in BASE_INPUTS:
        complete = complete & F.col(f"row.{c}").isNotNull()
    key, h = F.col(KEY), F.lit(float(horizon))
    row_x = registry.model_inputs(champion.features, key, h)
    row_x = [F.col(f"row.{f}") if f in BASE_INPUTS else x for f, x in zip(champion.features, row_x)]
    bg_x = [F.col(f"bg_{f}") if f in BASE_INPUTS else x for f, x in zip(champion.features, row_x)]
    items = []
    for i, (f, xr, xb, c) in enumerate(zip(champion.features, row_x, bg_x, champion.coefficients), start=1):
        m, sc = champion.means[i - 1], champion.scales[i - 1]
        impact = F.lit(float(c)) * (registry.zscore(xr, m, sc) - registry.zscore(xb, m, sc))
        items.append(F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), xr.alias("value"),
                              impact.alias("impact")))
    return (summary.where(complete)
            .select(KEY, F.col(f"row.{TS}").alias("origin_ts"), F.inline(F.array(*items))))


def _short_champion(t: Tables) -> registry.Champion:
    return registry.resolve_champions(t.registry())["short"]


def attribute_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive attribution of each ready city's short-bucket forecast at horizon 12."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    out = linear_attributions(background_summary(t.readings()), _short_champion(t))
    return out.select(KEY, "position", "feature", "value", "impact")


def top_impacts(attributions: DataFrame, k: int = ATTRIBUTION_TOP) -> DataFrame:
    """The ``k`` inputs with the largest absolute impact per series, ranked 1..k
    (ties by input position), picked by sorting an array within each row."""
    items = F.struct(F.abs("impact").alias("a"), (-F.col("position")).alias("p"), "feature", "impact")
    per = attributions.groupBy(KEY, "origin_ts").agg(F.collect_list(items).alias("items"))
    top = F.slice(F.sort_array("items", asc=False), 1, k)
    return per.select(KEY, "origin_ts", F.posexplode(top).alias("rank0", "it")).select(
        KEY, "origin_ts", (F.col("rank0") + 1).cast("int").alias("rank"),
        F.col("it.feature").alias("feature"), F.col("it.impact").alias("impact"))


def explain_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight inputs with the largest linear contributions per ready city."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    att = linear_attributions(background_summary(t.readings()), _short_champion(t))
    return top_impacts(att).select(KEY, "origin_ts", "rank", "feature", "impact")


def top_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight largest linear impacts per city in chart order (smallest first)."""
    session.prepare(spark)
    t = Tables(spark, data_dir)
    att = linear_attributions(background_summary(t.readings()), _short_champion(t))
    top = top_impacts(att)
    return top.select(KEY, (F.lit(ATTRIBUTION_TOP + 1) - F.col("rank")).cast("int").alias("order"),
                      "feature", "impact")


def _attribution_sql() -> str:
    x = ", ".join(f"'{c}': {c}" for c in BASE_INPUTS)
    return f"""
WITH sf AS ({fe.SERVING_FEATURES_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp DESC) AS _rn FROM sf),
bg AS (SELECT city, MAP {{{", ".join(f"'{c}': avg({c})" for c in BASE_INPUTS)}}} AS bm FROM b WHERE _rn <= 400
       GROUP BY city),
rw AS (SELECT city, timestamp AS origin_ts, MAP {{{x}}} AS xm FROM b WHERE _rn = 1
       AND {' AND '.join(f'{c} IS NOT NULL' for c in BASE_INPUTS)}),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket_name ORDER BY version DESC) AS _rn
       FROM model_registry WHERE bucket_name = 'short') WHERE _rn = 1),
e AS (SELECT rw.city, rw.origin_ts, CAST(i AS INTEGER) AS position, ch.features[i] AS feature,
        ch.coefficients[i] AS coef, ch.means[i] AS mu, CASE WHEN ch.scales[i] = 0 THEN 1.0 ELSE ch.scales[i] END AS sc,
        CASE WHEN ch.features[i] = 'horizon' THEN 12.0
             WHEN ch.features[i] LIKE 'city\\_%' ESCAPE '\\'
               THEN CASE WHEN ch.features[i] = 'city_' || rw.city THEN 1.0 ELSE 0.0 END
             ELSE rw.xm[ch.features[i]] END AS value,
        CASE WHEN ch.features[i] = 'horizon' THEN 12.0
             WHEN ch.features[i] LIKE 'city\\_%' ESCAPE '\\'
               THEN CASE WHEN ch.features[i] = 'city_' || rw.city THEN 1.0 ELSE 0.0 END
             ELSE bg.bm[ch.features[i]] END AS bgv
      FROM rw JOIN bg USING (city), ch, range(1, 30) AS r(i)),
a AS (SELECT city, origin_ts, position, feature, value, coef * ((value - mu) / sc - (bgv - mu) / sc) AS impact FROM e)
"""


ATTRIBUTE_LINEAR_SQL = _attribution_sql() + "SELECT city, position, feature, value, impact FROM a"
EXPLAIN_LATEST_FORECAST_SQL = _attribution_sql() + """
SELECT city, origin_ts, rank, feature, impact FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY abs(impact) DESC, position) AS INTEGER) AS rank FROM a)
WHERE rank <= 8
"""
TOP_ATTRIBUTIONS_SQL = _attribution_sql() + """
SELECT city, CAST(9 - rank AS INTEGER) AS "order", feature, impact FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY abs(impact) DESC, position) AS rank FROM a)
WHERE rank <= 8
"""
