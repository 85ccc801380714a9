"""Farm-grouped train/test splits of the panel and the compliance-risk model trained on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.keys import resolve_secret
from panelkit.operators.balance import sample_balanced
from panelkit.operators.rows import complete_cases
from panelkit.operators.sampling import GroupSplit, sample_groups, split_groups
from panelkit.plans import panel
from panelkit.plans.stage_jobs import load_tables
from panelkit.plans.workspace import job_dir, secret_tag, shared_dir


def complete_rows(frame: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    """``columns`` of those panel rows that miss none of them, from a frame with raw keys.

    Rows are judged by the raw farm id, so that only the complete ones are hashed, once.
    """
    columns = list(dict.fromkeys(columns))
    rows = complete_cases(frame, [panel.FID, *[c for c in columns if c in frame.columns]])
    return panel.with_pseudonyms(rows, secret).select(*columns)


def panel_split(spark: SparkSession, base_dir: str, secret: str | None = None, theme: str = config.DEFAULT_THEME,
                predictors: Sequence[str] = config.DEFAULT_PREDICTORS, fraction: float = config.DEFAULT_FRACTION,
                seed: int = config.DEFAULT_SEED, draw: Callable[..., DataFrame] = sample_groups) -> GroupSplit:
    """The group split of one theme of the assembled panel (farm, kept predictors, ``is_train``).

    The complete rows are checkpointed once; column statistics, the draw and later model fits read them.
    """
    key = resolve_secret(secret, spark=spark)
    shared_dir(spark)
    frame = panel.panel_frame(load_tables(spark, base_dir), known_farms=True).where(F.col("theme") == F.lit(theme))
    return split_groups(complete_rows(frame, ["farm", *predictors], key).checkpoint(), "farm", fraction, seed, draw)


def group_split_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                    theme: str = config.DEFAULT_THEME, predictors: Sequence[str] = config.DEFAULT_PREDICTORS,
                    fraction: float = config.DEFAULT_FRACTION, seed: int = config.DEFAULT_SEED,
                    groups: Sequence[str] = ()) -> DataFrame:
    """One theme's complete panel rows with ``is_train``; no farm is on both sides.

    ``groups`` names further columns to keep, for example to compare results by canton. They don't steer the draw.
    """
    return panel_split(spark, base_dir, secret, theme, [*predictors, *groups], fraction, seed).original


def stratified_split_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                         theme: str = config.DEFAULT_THEME, predictors: Sequence[str] = config.DEFAULT_PREDICTORS,
                         groups: Sequence[str] = ("canton", "zone", "result"), fraction: float = config.DEFAULT_FRACTION,
                         seed: int = config.DEFAULT_SEED) -> DataFrame:
    """The rows of :func:`group_split_job`, with farms drawn so that both sides mirror every value of ``groups``.

    ``groups`` that are no predictors are kept like predictors.
    """
    split = panel_split(spark, base_dir, secret, theme, [*predictors, *groups], fraction, seed,
                        partial(sample_balanced, columns=list(groups)))
    return split.original


def split_summary_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                      predictors: Sequence[str] = config.DEFAULT_PREDICTORS,
                      fraction: float = config.DEFAULT_FRACTION, seed: int = config.DEFAULT_SEED) -> DataFrame:
    """Per theme: farms and rows after dropping incomplete rows, and how they fall on each side.

    All themes are split in one distributed pass (strata of one sampling job), not in a loop; dropping
    constant predictors does not change which rows remain, so it is not needed for the counts. A theme
    without complete rows has zeros. The complete rows are checkpointed once and read by both the draw and
    the row counts.
    """
    key = resolve_secret(secret, spark=spark)
    shared_dir(spark)
    tables = load_tables(spark, base_dir)
    themes = panel.inspections_frame(tables["inspections"], config.DEFAULT_MIN_YEAR).select("theme").dropna().distinct()
    rows = complete_rows(panel.panel_frame(tables, known_farms=True), ["theme", "farm", *predictors], key).checkpoint()
    chosen = sample_groups(rows, "farm", fraction, seed, by=["theme"], flag="is_train")
    farms = chosen.groupBy("theme").agg(
        F.count(F.lit(1)).alias("farms"), F.sum(F.col("is_train").cast("long")).alias("train_farms"))
    counted = rows.join(chosen, ["theme", "farm"], "inner").groupBy("theme").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_train").cast("long")).alias("train_rows"))
    out = themes.join(farms, ["theme"], "left").join(counted, ["theme"], "left").fillna(0)
    return out.select(
        "theme", "farms", "train_farms", (F.col("farms") - F.col("train_farms")).alias("test_farms"),
        "rows", "train_rows", (F.col("rows") - F.col("train_rows")).alias("test_rows"),
    )


def predict_inspection_failure_job(spark: SparkSession, base_dir: str, secret: str | None = None,
                                   theme: str = config.DEFAULT_THEME,
                                   predictors: Sequence[str] = config.DEFAULT_PREDICTORS,
                                   fraction: float = config.DEFAULT_FRACTION, seed: int = config.DEFAULT_SEED,
                                   model_path: str | None = None) -> DataFrame:
    """Fit a failure classifier on the training farms and score every test row with ``p_fail``.

    Categorical predictors are one-hot encoded and numeric ones assembled as they are into a logistic
    regression (Spark ML, distributed). The fitted pipeline is saved to ``model_path`` (by default below
    the shared checkpoint folder). Test rows never reach the fit.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    key = resolve_secret(secret, spark=spark)
    split = panel_split(spark, base_dir, key, theme, predictors, fraction, seed)
    if "result" not in split.kept_columns:
        raise ValueError("the label 'result' holds a single value among complete rows; nothing to learn")
    features = [c for c in split.kept_columns if c not in ("farm", "result")]
    types = dict(split.original.dtypes)
    categorical = [c for c in features if types[c] == "string"]
    numeric = [c for c in features if types[c] != "string"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                                    outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}__vec" for c in categorical] + numeric, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))

    def labelled(df: DataFrame) -> DataFrame:
        return df.withColumn("label", (F.col("result") == F.lit("Fail")).cast("double"))

    model = Pipeline(stages=stages).fit(labelled(split.train))
    target = model_path or job_dir(spark, "predict_inspection_failure", base_dir, theme, seed, secret_tag(key)) + "/model"
    model.write().overwrite().save(target)
    scored = model.transform(labelled(split.test))
    return scored.select("farm", "result", vector_to_array("probability")[1].alias("p_fail"))
