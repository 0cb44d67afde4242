"""Model jobs: survey cells, splits, evaluation, fitting and scoring.

``train_vote_model`` and ``score_voter_file`` are the whole training and
scoring jobs; ``run_all_stages`` chains them with the report job, each stage
reading only what the previous one wrote.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrpark.functions.codes import state_of_county
from mrpark.functions.numbers import ratio
from mrpark.operators import design, evaluation, frames, geography, intervals, multilevel, strata
from mrpark.operators.calibration import calibration_summary, cells_to_people, logit_shift
from mrpark.operators.joins import broadcast_if_small
from mrpark.operators.multilevel import DEFAULT_DRAWS, DEFAULT_SEED
from mrpark.plans import inputs, report
from mrpark.sources.csv_io import read_csv_typed, write_csv
from mrpark.sources.tables import TABLE_SCHEMAS, Tables, table_path
from mrpark.sources.workspace import run_dir, stable_dir

HOLDOUT_DRAWS = DEFAULT_DRAWS
REDUCED_DRAWS = 50


# --------------------------------------------------------------------------
# Survey cells, design and splits


def survey_cell_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable survey rows collapsed to model cells with weight sums."""
    return strata.survey_cell_sums(inputs.survey_frame(spark, base_dir))


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18 design entries of every survey cell."""
    cells = survey_cell_sums(spark, base_dir)
    return design.design_entries(cells, strata.CELL_KEYS)


def poststrat_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voters per observed cell of all ten model keys."""
    return strata.poststrat_cells(inputs.voter_frame(spark, base_dir))


def poststrat_cells_reduced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voters per county, race, age bucket and gender."""
    return strata.poststrat_cells_reduced(inputs.voter_frame(spark, base_dir))


def unseen_levels_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group levels voters carry that the survey never trained."""
    return design.unseen_levels(
        inputs.voter_frame(spark, base_dir), survey_cell_sums(spark, base_dir)
    )


def survey_ordered_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and holdout rows of the survey frame by file order at 80 percent."""
    split = evaluation.ordered_split(inputs.survey_frame(spark, base_dir))
    return split.select("caseid", "row_id", "split")


def survey_seeded_split(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """An 80/20 split of the survey frame that ``seed`` repeats."""
    split = evaluation.seeded_split(inputs.survey_frame(spark, base_dir), seed)
    return split.select("caseid", "split")


def _split_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.ordered_split(inputs.survey_frame(spark, base_dir))


def holdout_complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout rows of the ordered split without a missing value."""
    split = _split_frame(spark, base_dir)
    return split.where(F.col("split") == "test").select(*frames.SURVEY_FRAME_COLUMNS).dropna()


def _baseline_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    holdout = holdout_complete_cases(spark, base_dir)
    county = broadcast_if_small(
        inputs.county_returns_frame(spark, base_dir).select("county_fips", F.col("b_vote_frac").alias("score"))
    )
    return holdout.join(county, "county_fips", "left").select(
        "caseid", "score", F.col("voted_b").alias("label"), "commonpostweight"
    )


def roc_curve_county_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the county's official candidate-B share as a holdout score."""
    return evaluation.roc_curve(_baseline_scored(spark, base_dir))


def roc_auc_county_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC of the county-share baseline on the holdout rows."""
    out = evaluation.auc(_baseline_scored(spark, base_dir))
    return out.select("auc", F.col("_p").cast("bigint").alias("n_pos"), F.col("_n").cast("bigint").alias("n_neg"))


def weighted_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey-weighted AUC of the county-share baseline on the holdout rows."""
    out = evaluation.auc(_baseline_scored(spark, base_dir), weight="commonpostweight")
    return out.select("auc", F.col("_p").alias("w_pos"), F.col("_n").alias("w_neg"))


def survey_weighted_state_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct weighted survey share per state beside the official two-party share."""
    from mrpark.operators.direct import survey_weighted_state_share as share

    return share(inputs.survey_frame(spark, base_dir), inputs.state_returns(spark, base_dir))


def direct_vs_official_county_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct survey estimates for well-sampled counties beside official shares."""
    from mrpark.operators.direct import direct_vs_official_county_share as share

    return share(inputs.survey_frame(spark, base_dir), inputs.county_returns_frame(spark, base_dir))


# --------------------------------------------------------------------------
# Fitting


def fit_survey(
    spark: SparkSession, frame: DataFrame, outcome: str = "voted_b", **kwargs
) -> multilevel.FittedModel:
    """Fit the multilevel model of ``outcome`` to the usable rows of a survey frame."""
    return multilevel.fit_multilevel(spark, strata.survey_cell_sums(frame, outcome), **kwargs)


def predict_respondents(spark: SparkSession, model: multilevel.FittedModel, rows: DataFrame, out: str) -> DataFrame:
    """Add the predicted probability ``out`` to survey rows without missing model variables."""
    keys = list(design.VOTE_MODEL.variables)
    cells = rows.select(*keys).distinct()
    return rows.join(score_people_cells(cells, multilevel.model_tables(spark, model), keys, out_col=out), keys, "left")


def penalised_logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-check fit: unit-variance independent normal penalties on all
    group effects; the optimum is unique."""
    model = fit_survey(
        spark, inputs.survey_frame(spark, base_dir), estimate_variances=False, correlated=False, n_draws=0
    )
    est = model.estimates_frame()
    est = est[est["level"] != multilevel.STAR][["term", "level", "estimate"]]
    return spark.createDataFrame(est, "term string, level string, estimate double")


def fit_multilevel_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the multilevel vote model on all usable survey rows, store its
    tables and return the estimates per term and level."""
    model = fit_survey(spark, inputs.survey_frame(spark, base_dir))
    path = run_dir(spark, "fit_multilevel_model")
    multilevel.save_model(spark, model, path)
    return multilevel.load_model(spark, path).estimates


def _model_cells(cells: DataFrame, t: Tables) -> DataFrame:
    """Attach the county-determined model variables to (county, race, age, gender) cells."""
    county = geography.county_returns_frame(t.county_returns)
    base = cells.withColumn("state_fips", F.substring("county_fips", 1, 2))
    return frames.attach_covariates(base, t.state_covariates, county, geography.state_returns(county))


def score_people_cells(cells: DataFrame, stored: multilevel.StoredModel, keys: list[str], **kw) -> DataFrame:
    return multilevel.score_cells(cells, stored.draws, keys, **kw)


def scored_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete holdout rows with ``y_hat`` under the model fitted on the training rows (scored per distinct cell)."""
    split = _split_frame(spark, base_dir)
    train = split.where(F.col("split") == "train")
    holdout = split.where(F.col("split") == "test").select(*frames.SURVEY_FRAME_COLUMNS).dropna()
    return predict_respondents(spark, fit_survey(spark, train), holdout, "y_hat")


def score_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout respondents' predictive probability of choosing B."""
    return scored_holdout(spark, base_dir).select("caseid", "voted_b", "y_hat")


def train_vote_model(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, n_draws: int = DEFAULT_DRAWS
) -> DataFrame:
    """Whole training job: frame, ordered split, fit on training rows,
    holdout ROC and AUC, refit on all rows and write the model tables.

    Returns one row: n_train, n_test, auc.  Writes the model to
    ``model_dir`` (a fresh run folder by default) plus ``evaluation``, ``roc``
    and ``fits`` tables beside it.
    """
    model_dir = model_dir or run_dir(spark, "train_vote_model")
    return train_model(spark, inputs.survey_frame(spark, base_dir), "voted_b", model_dir, n_draws)


def train_model(
    spark: SparkSession, frame: DataFrame, outcome: str, model_dir: str, n_draws: int = DEFAULT_DRAWS
) -> DataFrame:
    """Evaluate a model of ``outcome`` on the last fifth of a survey frame, refit it on all rows and store it.

    ``fits`` records for both fits whether they converged.
    """
    split = evaluation.ordered_split(frame).persist()
    try:
        train = split.where(F.col("split") == "train")
        holdout = split.where(F.col("split") == "test").select(*frame.columns).dropna()
        model = fit_survey(spark, train, outcome, n_draws=n_draws)
        scored = predict_respondents(spark, model, holdout, "score").select(
            "caseid", "score", F.col(outcome).alias("label")
        )
        evaluation.roc_curve(scored).write.parquet(f"{model_dir}/roc")
        auc_row = evaluation.auc(scored).first()
        n_train = split.where(F.col("split") == "train").count()
        n_test = holdout.count()
        final = fit_survey(spark, frame, outcome, n_draws=n_draws)
        multilevel.save_model(spark, final, model_dir)
        fits = [(name, m.converged, m.iterations) for name, m in (("training rows", model), ("all rows", final))]
        spark.createDataFrame(fits, "rows string, converged boolean, iterations int").write.parquet(f"{model_dir}/fits")
    finally:
        split.unpersist()
    result = spark.createDataFrame(
        [(n_train, n_test, auc_row["auc"])], "n_train bigint, n_test bigint, auc double"
    )
    result.write.parquet(f"{model_dir}/evaluation")
    return spark.read.parquet(f"{model_dir}/evaluation")


def vote_model(spark: SparkSession, base_dir: str, model_dir: str | None) -> multilevel.StoredModel:
    """The model stored in ``model_dir``; without one, a model fitted now on all usable survey rows."""
    if model_dir is None:
        model_dir = run_dir(spark, "vote_model")
        multilevel.save_model(spark, fit_survey(spark, inputs.survey_frame(spark, base_dir)), model_dir)
    return multilevel.load_model(spark, model_dir)


def model_store_and_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a fitted model, reload it and score the survey cells with both:
    one row per cell with the two probabilities and whether they are equal."""
    model = fit_survey(spark, inputs.survey_frame(spark, base_dir))
    path = run_dir(spark, "model_store_and_reload")
    multilevel.save_model(spark, model, path)
    reloaded = multilevel.load_model(spark, path)
    in_memory = multilevel.model_tables(spark, model)
    cells = survey_cell_sums(spark, base_dir)
    keys = list(design.VOTE_MODEL.variables)
    before = score_people_cells(cells, in_memory, keys, out_col="p_before")
    after = score_people_cells(cells, reloaded, keys, out_col="p_reloaded")
    both = before.join(after, keys, "full_outer")
    return both.select(*keys, "p_before", "p_reloaded", (F.col("p_before") == F.col("p_reloaded")).alias("identical"))


def _scored_voter_cells(spark: SparkSession, base_dir: str, stored: multilevel.StoredModel, **options) -> DataFrame:
    people = inputs.people_to_score(Tables(spark, base_dir))
    return score_voter_cells(spark, base_dir, strata.poststrat_cells_reduced(people), stored, **options)


def score_voter_cells(
    spark: SparkSession,
    base_dir: str,
    cells: DataFrame,
    stored: multilevel.StoredModel,
    out: str = "p_voted_b",
    **options,
) -> DataFrame:
    """Add the model's probability ``out`` to (county, race, age bucket, gender) cells; other columns stay.

    ``options`` are ``n_draws`` and ``keep_draws`` of ``multilevel.score_cells``.
    """
    modelled = _model_cells(cells, Tables(spark, base_dir))
    keys = [*cells.columns, *[v for v in design.VOTE_MODEL.variables if v not in cells.columns]]
    return multilevel.score_cells(modelled, stored.draws, keys, out_col=out, **options)


def score_cells(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Voter cells (county, race, age bucket, gender) with the stored model's
    posterior mean probability of choosing B."""
    scored = _scored_voter_cells(spark, base_dir, vote_model(spark, base_dir, model_dir))
    return scored.select(*strata.REDUCED_KEYS, "n", "p_voted_b")


def posterior_draw_scoring(spark: SparkSession, base_dir: str, n_draws: int = REDUCED_DRAWS, model_dir: str | None = None) -> DataFrame:
    """Voter cells scored from the first ``n_draws`` posterior draws, with the
    Monte Carlo standard error that the reduction costs."""
    scored = _scored_voter_cells(spark, base_dir, vote_model(spark, base_dir, model_dir), n_draws=n_draws, keep_draws=True)
    with_se = multilevel.with_monte_carlo_error(scored, "p_voted_b")
    return with_se.select(
        *strata.REDUCED_KEYS, "n", "p_voted_b", "mc_se", F.lit(n_draws).alias("draws")
    )


def mrp_county_estimates(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Uncalibrated MRP estimate of the candidate-B share per county."""
    scored = _scored_voter_cells(spark, base_dir, vote_model(spark, base_dir, model_dir))
    per_county = scored.groupBy("county_fips").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("p_voted_b")) / F.sum("n")).alias("estimate")
    )
    official = broadcast_if_small(
        inputs.county_returns_frame(spark, base_dir).select("county_fips", F.col("b_vote_frac").alias("official"))
    )
    return per_county.join(official, "county_fips", "left").select("county_fips", "n", "estimate", "official")


def county_estimate_intervals(spark: SparkSession, base_dir: str, level: float = 0.9, model_dir: str | None = None) -> DataFrame:
    """Per county: the uncalibrated MRP estimate of the candidate-B two-party
    share with its central ``level`` posterior interval, beside the official
    two-party share."""
    from mrpark.operators.direct import two_party_share

    scored = _scored_voter_cells(spark, base_dir, vote_model(spark, base_dir, model_dir), keep_draws=True)
    est = intervals.area_intervals(scored, "county_fips", "n", level=level)
    official = broadcast_if_small(two_party_share(inputs.county_returns_frame(spark, base_dir), "county_fips"))
    return est.join(official, "county_fips", "left").select(
        "county_fips", "n", "estimate", "lower", "upper", F.col("official_share").alias("official"), "draws"
    )


def state_estimate_intervals(spark: SparkSession, base_dir: str, level: float = 0.9, model_dir: str | None = None) -> DataFrame:
    """Per state: the MRP estimate with its posterior interval beside the
    official two-party share, where the survey is dense enough to judge the model."""
    from mrpark.operators.direct import two_party_share

    scored = _scored_voter_cells(spark, base_dir, vote_model(spark, base_dir, model_dir), keep_draws=True)
    scored = scored.withColumn("state_fips", F.substring("county_fips", 1, 2))
    est = intervals.area_intervals(scored, "state_fips", "n", level=level)
    official = broadcast_if_small(two_party_share(inputs.state_returns(spark, base_dir), "state_fips"))
    return est.join(official, "state_fips", "left").select(
        "state_fips", "n", "estimate", "lower", "upper", F.col("official_share").alias("official"), "draws"
    )


# --------------------------------------------------------------------------
# Scoring job


def official_shares(spark: SparkSession, base_dir: str, area: str = "county_fips", two_party: bool = False) -> DataFrame:
    """Candidate B's official share ``t`` per county or state, of all votes or of the two major candidates' votes."""
    returns = (inputs.state_returns if area == "state_fips" else inputs.county_returns_frame)(spark, base_dir)
    share = ratio(F.col("b_vote"), F.col("a_vote") + F.col("b_vote")) if two_party else F.col("b_vote_frac")
    return returns.select(area, share.alias("t"))


def calibrate_voter_cells(
    spark: SparkSession,
    base_dir: str,
    scored: DataFrame,
    area: str = "county_fips",
    two_party: bool = False,
    n: str = "n",
    out: str = "p_voted_b_corrected",
) -> DataFrame:
    """Shift the probabilities of scored voter cells to official candidate-B shares.

    ``area`` is ``county_fips`` or ``state_fips``; ``two_party`` takes the share
    of the two major candidates' votes in place of all votes; ``n`` counts the
    people of a cell that the shares are to hold for.
    """
    if area == "state_fips":
        scored = scored.withColumn(area, state_of_county(F.col("county_fips")))
    return logit_shift(scored, area, n, "p_voted_b", official_shares(spark, base_dir, area, two_party), "t", out)


def calibrated_voter_cells(
    spark: SparkSession, base_dir: str, stored: multilevel.StoredModel
) -> DataFrame:
    """Scored voter cells shifted per county to the official candidate-B share."""
    scored = _scored_voter_cells(spark, base_dir, stored).select(*strata.REDUCED_KEYS, "n", "p_voted_b")
    return calibrate_voter_cells(spark, base_dir, scored)


def calibration_shift_report(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per county: the modelled candidate-B share, the official target, the
    logit shift calibration applied and the share after it.  Large shifts
    mark the counties the model fits worst."""
    cells = calibrated_voter_cells(spark, base_dir, vote_model(spark, base_dir, model_dir))
    summary = calibration_summary(cells, "county_fips", "n", "p_voted_b", "p_voted_b_corrected")
    targets = broadcast_if_small(
        inputs.county_returns_frame(spark, base_dir).select("county_fips", F.col("b_vote_frac").alias("target"))
    )
    return summary.join(targets, "county_fips", "left").select(
        "county_fips", "n", "modelled", "target", "shift", "calibrated"
    )


def write_scored_people(
    spark: SparkSession,
    base_dir: str,
    stored: multilevel.StoredModel,
    out_dir: str,
    area_only: bool = False,
    include_lowest_age: bool = False,
    keep: tuple[str, ...] = (),
    **calibration,
) -> DataFrame:
    """Voters with their raw and calibrated probability, and the ``keep`` columns of the voter file.

    The distinct voters are written once to ``out_dir/voters``; cells and
    person scores both read that table.
    """
    t = inputs.tables(spark, base_dir, area_only)
    inputs.people_to_score(t, keep, include_lowest_age=include_lowest_age).write.parquet(f"{out_dir}/voters")
    people = spark.read.parquet(f"{out_dir}/voters")
    scored = score_voter_cells(spark, base_dir, strata.poststrat_cells_reduced(people), stored)
    calibrated = calibrate_voter_cells(spark, base_dir, scored.select(*strata.REDUCED_KEYS, "n", "p_voted_b"), **calibration)
    calibrated.write.parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells")
    return cells_to_people(people, cells, "p_voted_b", "p_voted_b_corrected", keep=("lalvoterid", *keep))


def score_voter_file(
    spark: SparkSession,
    base_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    area_only: bool = False,
    **options,
) -> DataFrame:
    """Whole scoring job: voters, cells, cell scores from the stored model,
    calibration to official results, person scores written as CSV.

    Without ``model_dir`` the model is first trained into a run folder.
    ``area_only`` scores study-area voters alone.  ``options`` are
    ``include_lowest_age`` and those of ``calibrate_voter_cells``: the area
    (county or state) and the share (of all or of two-party votes) to match.
    """
    if model_dir is None:
        model_dir = run_dir(spark, "train_vote_model")
        train_vote_model(spark, base_dir, model_dir)
    out_dir = out_dir or run_dir(spark, "score_voter_file")
    stored = multilevel.load_model(spark, model_dir)
    people = write_scored_people(spark, base_dir, stored, out_dir, area_only, **options)
    scores_path = f"{out_dir}/person_scores"
    write_csv(people, scores_path)
    return read_csv_typed(spark, scores_path, report.PERSON_SCORE_SCHEMA, multi_line=False)


COMPLETE_TABLE = "complete"


def _completed_attempt(spark: SparkSession, stage_root: str) -> str | None:
    """The attempt folder under ``stage_root`` that holds a ``complete`` table
    (written as a stage's last step), or None."""
    from pyspark.errors import AnalysisException

    try:
        found = (
            spark.read.parquet(f"{stage_root}/*/{COMPLETE_TABLE}")
            .select(F.col("_metadata.file_path").alias("file"))
            .orderBy("file")
            .limit(1)
            .collect()
        )
    except AnalysisException:
        return None
    if not found:
        return None
    file = found[0]["file"]
    return file[: file.rindex(f"/{COMPLETE_TABLE}/")]


def _attempt(spark: SparkSession, stage_root: str) -> tuple[str, bool]:
    """(folder, done): the completed attempt of a stage, or a fresh folder for a new one.

    A stopped attempt is never reused or removed; the next run writes a new
    folder beside it, so no write has to replace anything."""
    done = _completed_attempt(spark, stage_root)
    if done is not None:
        return done, True
    return f"{stage_root}/{uuid.uuid4().hex}", False


def _mark_complete(spark: SparkSession, attempt: str, stage: str) -> None:
    """Record that every output of ``stage`` in ``attempt`` is written."""
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.parquet(f"{attempt}/{COMPLETE_TABLE}")


def inputs_state(spark: SparkSession, base_dir: str) -> str:
    """A digest of the folder's name and its input files: their names, sizes and times of change."""
    files = spark.read.format("binaryFile").load([table_path(base_dir, name) for name in TABLE_SCHEMAS])
    listed = files.select("path", "length", F.col("modificationTime").cast("string")).orderBy("path").collect()
    return hashlib.sha1(repr([base_dir, *map(tuple, listed)]).encode()).hexdigest()[:16]


def run_all_stages(spark: SparkSession, base_dir: str, run_key: str | None = None) -> DataFrame:
    """Train, score and report in order; each stage reads only the files the
    previous one wrote and is skipped when a completed attempt exists, so a
    rerun after a stop resumes where it ended.  Changed input files start a new
    run.  Returns the county export."""
    key = f"{run_key or 'run'}-{inputs_state(spark, base_dir)}"
    root = stable_dir(spark, "run_all_stages", key)
    model_dir, model_done = _attempt(spark, f"{root}/model")
    if not model_done:
        train_vote_model(spark, base_dir, model_dir)
        _mark_complete(spark, model_dir, "model")
    score_dir, score_done = _attempt(spark, f"{root}/scores")
    if not score_done:
        score_voter_file(spark, base_dir, model_dir, score_dir)
        _mark_complete(spark, score_dir, "scores")
    report_dir, report_done = _attempt(spark, f"{root}/report")
    if not report_done:
        report.household_stimulus_report(spark, base_dir, f"{score_dir}/person_scores", report_dir)
        _mark_complete(spark, report_dir, "report")
    return read_csv_typed(spark, f"{report_dir}/county_export", report.EXPORT_SCHEMA).orderBy(
        F.asc_nulls_last("state"), F.asc_nulls_last("fips")
    )
