"""Recommender jobs: build and refresh the training set, tune, train, publish, recommend.

Each public function here reads the tables it needs from a folder of Parquet tables
(``data_dir``) and returns a DataFrame, so it can be scheduled or called from a
notebook alike. Jobs that publish versions write below a fresh run folder inside the
shared work root (``spark.checkpoint.dir``); the lower-level ``*_into`` functions take
an explicit store root for production use.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playrank.functions.calendar import utc_date
from playrank.operators import evaluate as ev
from playrank.operators.model import factor_table, name_items, recommend, score_pairs, similar_items, train_implicit
from playrank.operators.ratings import (
    merge_ratings,
    plays_since,
    resolve_aliases,
    sum_ratings,
    to_ratings,
)
from playrank.operators.tuning import DEFAULT_GRID, cross_validate, grid_search
from playrank.session import run_folder
from playrank.sources import text
from playrank.sources.ratings_log import RATINGS_SCHEMA, append_ratings, compact_ratings, read_ratings
from playrank.sources.store import VersionedStore, folded_events
from playrank.sources.tables import read_table, read_text_lines

FACTORS_SCHEMA = "id int, features array<float>"
# Plays recorded after this instant are new relative to the historical export.
CUTOFF = dt.datetime(2018, 1, 16, tzinfo=dt.timezone.utc)
SEED = 42
# Refreshes after which the ids of all folded plays are written together.
COMPACTED = 50
# Deltas that readers of a snapshot sum up before the nightly run folds them into it.
READ_DELTAS = 20


# ----------------------------------------------------------------------------- inputs

def plays(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return text.parse_play_lines(read_table(spark, data_dir, "play_lines"), strict=strict)


def artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_artist_lines(read_table(spark, data_dir, "artist_lines"))


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_alias_lines(read_table(spark, data_dir, "alias_lines"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_events")


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first training set: parsed plays, aliased one hop, summed per (user, item)."""
    return sum_ratings(resolve_aliases(plays(spark, data_dir), aliases(spark, data_dir)))


def new_plays(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Site plays after ``cutoff`` as unit ratings, artist aliased one hop on entry."""
    inc = plays_since(events(spark, data_dir), cutoff)
    return resolve_aliases(inc, aliases(spark, data_dir))


# ----------------------------------------------------------------------------- parsing

def parse_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (user, item, rating) rows of the play-count export; malformed lines dropped."""
    return plays(spark, data_dir)


def parse_play_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of an export that must be clean; fails before any row is returned if a line is malformed."""
    return text.all_play_lines(read_table(spark, data_dir, "clean_play_lines"))


def parse_artist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (item, name) rows of the artist file."""
    return artists(spark, data_dir)


def parse_alias_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical artist id per alias id."""
    return aliases(spark, data_dir)


def resolve_alias_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed plays with each artist replaced by its canonical id, one hop, every row kept."""
    return resolve_aliases(plays(spark, data_dir), aliases(spark, data_dir))


def merged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first training set merged with the site's new plays, summed per (user, item)."""
    inc = new_plays(spark, data_dir).select("user", "item", "rating")
    return merge_ratings(training_ratings(spark, data_dir), inc)


def training_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the export and the training set built from it."""
    lines = text.play_line_validity(read_table(spark, data_dir, "play_lines")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines"))
    snap = training_ratings(spark, data_dir).agg(
        F.count_distinct("user").alias("users"), F.count_distinct("item").alias("items"),
        F.count(F.lit(1)).alias("pairs"), F.sum("rating").alias("plays"))
    # Both sides are single-row metrics; they are combined on the driver.
    a, b = lines.first(), snap.first()
    users, items, pairs = int(b["users"]), int(b["items"]), int(b["pairs"])
    density = pairs / (users * items) if users and items else None
    row = (int(a["lines"]), int(a["valid_lines"]), users, items, pairs,
           float(b["plays"]) if b["plays"] is not None else None, density)
    return spark.createDataFrame(
        [row], "lines bigint, valid_lines bigint, users bigint, items bigint, pairs bigint, plays double, "
        "density double")


# ----------------------------------------------------------------------------- publishing

def build_training_set_into(spark: SparkSession, data_dir: str, root: str) -> int:
    """Publish the first typed training snapshot under ``root``/snapshots.

    The cleaned artist table is written beside the snapshot (the version folder with an
    ``_artists`` suffix). The count of malformed export lines is observed while the
    snapshot is written, in the same pass, and stored in the manifest.
    """
    store = VersionedStore(spark, f"{root}/snapshots")
    seen = Observation("play_lines")
    lines = text.play_line_validity(read_table(spark, data_dir, "play_lines")).observe(
        seen, F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("dropped"))
    parsed = lines.where("valid").select("user", "item", "rating")
    snapshot = sum_ratings(resolve_aliases(parsed, aliases(spark, data_dir)))
    artist_rows = artists(spark, data_dir)
    counts: dict = {}

    def write(path: str) -> None:
        snapshot.write.mode("errorifexists").parquet(path)
        counts.update(seen.get)
        artist_rows.write.mode("errorifexists").parquet(path + "_artists")

    return store.publish_with(write, high_water=None, info=lambda: {"source": "export", **counts})


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    return read_ratings(VersionedStore(spark, f"{root}/snapshots"), version)


def refresh_into(spark: SparkSession, events_df: DataFrame, aliases_df: DataFrame, root: str,
                 cutoff: dt.datetime = CUTOFF, batch_id: int | None = None) -> int | None:
    """Add plays that no version holds yet to the latest snapshot, as a new version of which only these are written.

    Batch runs and stream micro-batches both come here. A play is known by its event id, whatever the
    order in which rows arrive or are split into runs, so a repeated or replayed row changes
    nothing. Returns the new version, or None when there was nothing new.
    """
    store = VersionedStore(spark, f"{root}/snapshots")
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"no snapshot published under {root}")
    new, known = plays_since(events_df, cutoff), folded_events(store)
    if known is not None:
        low, high = new.agg(F.min("event_id"), F.max("event_id")).first()
        if low is None:
            return None
        new = new.join(known.where(F.col("event_id").between(low, high)), "event_id", "left_anti")
    new = new.checkpoint(eager=True)
    count, high = new.agg(F.count(F.lit(1)), F.max("event_id")).first()
    if not count:
        return None
    compact = known is not None and (latest["version"] + 1) % COMPACTED == 0
    ids = new.select("event_id").union(known) if compact else new.select("event_id")

    def write_ids(path: str) -> None:
        ids.repartitionByRange("event_id").sortWithinPartitions("event_id").write.mode("errorifexists").parquet(path + "_events")

    return append_ratings(store, resolve_aliases(new, aliases_df).select("user", "item", "rating"), write_ids,
                          info={"source": "refresh", "cutoff": cutoff.isoformat(), "events": "all" if compact or known is None else "new"},
                          high_water=max(high, latest["high_water"] or high), batch_id=batch_id)


def retrain_into(spark: SparkSession, root: str, grid=DEFAULT_GRID, final_iterations: int = 5,
                 seed: int = SEED) -> dict:
    """Tune on the latest snapshot, refit on all its rows and publish the model.

    The model is saved in a new version folder of ``root``/models; the pointer moves
    only after the save completes.
    """
    ratings = read_snapshot(spark, root).checkpoint(eager=True)
    tuned = grid_search(spark, ev.holdout_split(ratings, seed=seed), grid, seed=seed)
    best = tuned.where("chosen").first()
    model = train_implicit(ratings, rank=best["rank"], iterations=final_iterations, reg=best["reg"],
                           alpha=best["alpha"], seed=seed)
    snapshot_version = VersionedStore(spark, f"{root}/snapshots").latest()["version"]
    info = {"rank": best["rank"], "reg": best["reg"], "alpha": best["alpha"], "auc": best["auc"],
            "snapshot_version": snapshot_version}
    store = VersionedStore(spark, f"{root}/models")
    version = store.publish_with(lambda p: model.write().save(p), info=info)
    return {**info, "version": version}


def load_model(spark: SparkSession, root: str, version: int | None = None) -> ALSModel:
    """Load the model version the pointer names (or ``version``)."""
    return ALSModel.load(VersionedStore(spark, f"{root}/models").path_of(version))


def import_exports(spark: SparkSession, play_files: str, artist_files: str, alias_files: str, root: str) -> DataFrame:
    """Build the named training set from plain or gzipped text exports and publish it below ``root``.

    Ratings and artists are stored as typed tables; the lines each parser dropped are counted in the
    manifest. Returns ``user, item, rating, name``.
    """
    files = {"plays": read_text_lines(spark, play_files), "artists": read_text_lines(spark, artist_files),
             "aliases": read_text_lines(spark, alias_files)}
    named = text.parse_artist_lines(files["artists"])
    ratings = sum_ratings(resolve_aliases(text.parse_play_lines(files["plays"]), text.parse_alias_lines(files["aliases"])))
    kept = {"plays": text.parse_play_lines(files["plays"]).count(), "artists": named.count(),
            "aliases": text.valid_alias_lines(files["aliases"]).count()}
    dropped = {name: lines.count() - kept[name] for name, lines in files.items()}
    VersionedStore(spark, f"{root}/artists").publish(named)
    store = VersionedStore(spark, f"{root}/snapshots")
    store.publish(ratings, info={"source": "text exports", "dropped": dropped})
    return store.read(RATINGS_SCHEMA).join(text.artist_names(named), "item", "left").select("user", "item", "rating", "name")


def import_table(source: DataFrame, root: str, user: str, item: str, rating: str, strict: bool = False) -> DataFrame:
    """Publish a caller's own table as a training snapshot below ``root`` and return it.

    Rows that don't fit are written to a quarantine table with a reason; with ``strict`` the first
    one fails the job and nothing is published.
    """
    spark = source.sparkSession
    bound = to_ratings(source, user, item, rating).checkpoint(eager=True)
    rejected = bound.where("reason is not null").select("source", "reason")
    if strict and (bad := rejected.first()):
        raise ValueError(f"{bad['reason']}: {bad['source']}")
    rejected.write.mode("errorifexists").parquet(f"{root}/quarantine-{uuid.uuid4().hex}")
    VersionedStore(spark, f"{root}/snapshots").publish(sum_ratings(bound.where("reason is null")), info={"source": "table"})
    return read_snapshot(spark, root)


def _prepared_run(spark: SparkSession, data_dir: str, job: str) -> str:
    """A new run folder holding the first snapshot refreshed with the site's plays."""
    root = run_folder(spark, job)
    build_training_set_into(spark, data_dir, root)
    refresh_into(spark, events(spark, data_dir), aliases(spark, data_dir), root)
    return root


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first training snapshot in a new run folder and read it back."""
    root = run_folder(spark, "build_training_set")
    build_training_set_into(spark, data_dir, root)
    return read_snapshot(spark, root)


def refresh_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first snapshot, fold the new site plays into it, read the latest back."""
    root = _prepared_run(spark, data_dir, "refresh_training_set")
    return read_snapshot(spark, root)


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, tune over the grid, refit on all rows, publish; one row describing the model."""
    root = _prepared_run(spark, data_dir, "retrain_model")
    info = retrain_into(spark, root)
    snap = read_snapshot(spark, root)
    counts = snap.agg(F.count_distinct("user").alias("users"), F.count_distinct("item").alias("items"))
    return counts.select(
        F.lit(info["rank"]).cast("int").alias("rank"), F.lit(info["reg"]).cast("double").alias("reg"),
        F.lit(info["alpha"]).cast("double").alias("alpha"), F.col("users").cast("bigint"),
        F.col("items").cast("bigint"), F.lit(info["auc"]).cast("double").alias("auc"))


def export_model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a retrained model and return the factor tables read back from the latest version."""
    root = _prepared_run(spark, data_dir, "export_model_factors")
    retrain_into(spark, root)
    return factor_table(load_model(spark, root))


RECOMMENDATION_SCHEMA = "user int, rank int, item int, score double, name string"


def export_recommendations(recs: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write recommendations to a new dated folder below ``root``/recommendations.

    ``fmt`` "parquet" keeps the typed rows; "text" writes one tab-separated line per
    row (user, rank, item, score, name). Returns the folder.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/recommendations/{stamp}"
    if fmt == "parquet":
        recs.write.mode("errorifexists").parquet(path)
    elif fmt == "text":
        line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in recs.columns])
        recs.select(line.alias("value")).write.mode("errorifexists").text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def _named_recommendations(spark: SparkSession, data_dir: str, root: str, exclude_played: bool,
                           n: int = 5, users: DataFrame | None = None) -> DataFrame:
    model = load_model(spark, root)
    exclude = read_snapshot(spark, root) if exclude_played else None
    recs = recommend(model, n=n, users=users, exclude=exclude)
    named = name_items(recs, text.artist_names(artists(spark, data_dir)))
    path = export_recommendations(named.select("user", "rank", "item", "score", "name"), root)
    return spark.read.schema(RECOMMENDATION_SCHEMA).parquet(path)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five named artists for every listener from the latest published model."""
    root = _prepared_run(spark, data_dir, "recommend_for_users")
    retrain_into(spark, root)
    return _named_recommendations(spark, data_dir, root, exclude_played=False)


def ensure_model(spark: SparkSession, data_dir: str, root: str, grid=DEFAULT_GRID) -> None:
    """Train and publish a model if the store under ``root`` holds none yet."""
    if VersionedStore(spark, f"{root}/models").latest() is None:
        if VersionedStore(spark, f"{root}/snapshots").latest() is None:
            build_training_set_into(spark, data_dir, root)
            refresh_into(spark, events(spark, data_dir), aliases(spark, data_dir), root)
        retrain_into(spark, root, grid=grid)


def serve_recommendations(spark: SparkSession, data_dir: str, root: str, users: DataFrame, exclude_played: bool = False,
                          grid=DEFAULT_GRID) -> DataFrame:
    """Top five named artists for chosen listeners (``user``) from the model the store's pointer names.

    Nothing is trained unless the store under ``root`` holds no model yet.
    """
    ensure_model(spark, data_dir, root, grid)
    return _named_recommendations(spark, data_dir, root, exclude_played, users=users)


def similar_artists(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """For each artist the five most similar ones by the latest model, with their names."""
    root = root or run_folder(spark, "similar_artists")
    ensure_model(spark, data_dir, root)
    found = similar_items(load_model(spark, root), f"{root}/similar-{uuid.uuid4().hex}")
    names = text.artist_names(artists(spark, data_dir)).withColumnRenamed("item", "similar")
    return found.join(names, "similar", "left").select("item", "rank", "similar", "similarity", "name")


def recommend_from_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Named top five for the listeners of the latest day on which anything was played."""
    played = events(spark, data_dir).select(F.col("user_id").alias("user"), utc_date("update_time").alias("day"))
    last = played.agg(F.max("day")).first()[0]
    users = played.where(F.col("day") == F.lit(last)).select("user").distinct()
    return serve_recommendations(spark, data_dir, root or run_folder(spark, "recommend_from_store"), users)


def recommend_unplayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five named artists per listener, never one the listener already played."""
    root = _prepared_run(spark, data_dir, "recommend_unplayed")
    retrain_into(spark, root)
    return _named_recommendations(spark, data_dir, root, exclude_played=True)


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's recommended artists expanded to the catalogue tracks of those artists."""
    recs = recommend_for_users(spark, data_dir)
    tracks = read_table(spark, data_dir, "tracks").where(F.col("artist_id").isNotNull())
    tracks = resolve_aliases(tracks, aliases(spark, data_dir), col="artist_id")
    return recs.join(tracks.select(F.col("artist_id").alias("item"), F.col("id").alias("track_id"),
                                   "music_name"), "item").select("user", "rank", "item", "track_id", "music_name")


def nightly_recommendation_run(spark: SparkSession, data_dir: str, root: str | None = None,
                               grid=DEFAULT_GRID) -> DataFrame:
    """Refresh the snapshot with new plays, retrain with tuning, publish named recommendations.

    With ``root`` given, runs against that persistent store: the first run builds the
    initial snapshot, later runs publish a new snapshot only when there are new plays.
    """
    if root is None:
        root = run_folder(spark, "nightly")
    if VersionedStore(spark, f"{root}/snapshots").latest() is None:
        build_training_set_into(spark, data_dir, root)
    refresh_into(spark, events(spark, data_dir), aliases(spark, data_dir), root)
    compact_ratings(VersionedStore(spark, f"{root}/snapshots"), least_deltas=READ_DELTAS)
    retrain_into(spark, root, grid=grid)
    return _named_recommendations(spark, data_dir, root, exclude_played=False)


# ----------------------------------------------------------------------------- evaluation

def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.holdout_split(training_ratings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set with ``side`` "train" or "test" by seeded pair hash."""
    return _split(spark, data_dir)


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0..N-1 index over the training set's distinct artists."""
    return ev.item_index(training_ratings(spark, data_dir))


def _negatives(spark: SparkSession, split: DataFrame) -> DataFrame:
    test = split.where(F.col("side") == "test").select("user", "item")
    return ev.sample_negatives(test, ev.item_index(split), seed=SEED)


def sample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded negative draws per listener, as many as the listener's held-out artists."""
    split = _split(spark, data_dir).checkpoint(eager=True)
    return _negatives(spark, split)


def _fit_train_side(spark: SparkSession, data_dir: str):
    split = _split(spark, data_dir).checkpoint(eager=True)
    train = split.where(F.col("side") == "train").select("user", "item", "rating")
    model = train_implicit(train, rank=10, iterations=10, reg=1.0, alpha=1.0, seed=SEED)
    return split, model


def train_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit ALS (rank 10, 10 iterations, reg 1, alpha 1) on the train side; factor rows."""
    _, model = _fit_train_side(spark, data_dir)
    return factor_table(model)


def score_heldout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot-product scores of the held-out pairs under the train-side model."""
    split, model = _fit_train_side(spark, data_dir)
    test = split.where(F.col("side") == "test").select("user", "item")
    return score_pairs(test, model.userFactors, model.itemFactors)


def per_user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC per listener of the train-side model against sampled negatives."""
    split, model = _fit_train_side(spark, data_dir)
    test = split.where(F.col("side") == "test").select("user", "item")
    negatives = _negatives(spark, split)
    pos = score_pairs(test, model.userFactors, model.itemFactors)
    neg = score_pairs(negatives, model.userFactors, model.itemFactors)
    return ev.per_user_auc(pos, neg)


def popularity_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact held-out AUC per listener when artists are scored by total training plays."""
    split = _split(spark, data_dir).checkpoint(eager=True)
    return ev.popularity_baseline_auc(split, split)


def grid_search_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out AUC of the eight grid candidates, with the best one marked."""
    return grid_search(spark, _split(spark, data_dir).checkpoint(eager=True))


def backtest_into(history: DataFrame, later: DataFrame, root: str) -> DataFrame:
    """Per listener of both tables: how many of the artists first played ``later`` were recommended before.

    The five picks of a model fitted on ``history`` (``user, item, rating``) are compared with the five most
    popular artists, both without the listener's own. The report is published below ``root``; its
    manifest row holds the listeners and the mean hits of both methods.
    """
    history = history.checkpoint(eager=True)
    pairs = later.select("user", "item").distinct().join(history.select("user").distinct(), "user", "left_semi").checkpoint(eager=True)
    users = pairs.select("user").distinct()
    new = pairs.join(history, ["user", "item"], "left_anti")
    model = train_implicit(history, rank=10, iterations=10, reg=1.0, alpha=1.0, seed=SEED)
    picks = recommend(model, n=5, users=users, exclude=history.join(users, "user", "left_semi"))
    hits = (new.join(ev.popular_picks(history, new), ["user", "item"], "left")
            .join(picks.select("user", "item", F.lit(1).alias("_model")), ["user", "item"], "left")
            .groupBy("user").agg(F.count(F.lit(1)).alias("new_artists"), F.count("popular").alias("popular_hits"),
                                 F.count("_model").alias("model_hits")))
    seen = Observation("backtest")
    report = users.join(hits, "user", "left").select(
        "user", F.coalesce("new_artists", F.lit(0)).cast("bigint").alias("new_artists"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("popular_hits", "model_hits")]).observe(
        seen, F.count(F.lit(1)).alias("users"), F.avg("popular_hits").alias("mean_popular_hits"), F.avg("model_hits").alias("mean_model_hits"))
    store = VersionedStore(history.sparkSession, f"{root}/backtests")
    store.publish_with(lambda path: report.write.parquet(path), info=lambda: dict(seen.get))
    return store.read("user int, new_artists bigint, popular_hits int, model_hits int")


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would recommendations from the export have named what listeners went on to play on the site?"""
    return backtest_into(training_ratings(spark, data_dir), new_plays(spark, data_dir), run_folder(spark, "backtest_recommendations"))


def cross_validate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold model selection over the grid: mean and spread of AUC per candidate."""
    return cross_validate(spark, training_ratings(spark, data_dir).checkpoint(eager=True), k=5)


# ----------------------------------------------------------------------------- exchange, reports

def artist_pair_text_into(spark: SparkSession, artists_df: DataFrame, folder: str) -> DataFrame:
    """Write artists as "(id,name)" text lines to ``folder``; return ``item, line`` read back."""
    text.to_pair_text(artists_df).select("line").write.mode("errorifexists").text(folder)
    back = text.read_pair_lines(spark, folder)
    return back.select(text.pair_item(F.col("line")).alias("item"), "line")


def artist_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned artist table exchanged as "(id,name)" text lines, read back from the written folder."""
    folder = run_folder(spark, "artist_pair_text")
    return artist_pair_text_into(spark, artists(spark, data_dir), folder)


def unseen_users_items(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Listeners and artists of new plays that the training snapshot does not know."""
    inc = new_plays(spark, data_dir, cutoff)
    snap = training_ratings(spark, data_dir)
    users = inc.join(snap.select("user").distinct(), "user", "left_anti").groupBy("user").agg(
        F.count(F.lit(1)).alias("plays"))
    items = inc.join(snap.select("item").distinct(), "item", "left_anti").groupBy("item").agg(
        F.count(F.lit(1)).alias("plays"))
    return users.select(F.lit("user").alias("kind"), F.col("user").alias("id"), "plays").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("item").alias("id"), "plays"))


def alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases whose canonical id is itself an alias: ``alias_id, canonical_id, next_id``.

    Plays are resolved one hop, so these chains leave plays on an id that is still an
    alias; the report tells the catalogue team which alias lines to fix.
    """
    al = aliases(spark, data_dir)
    nxt = al.select(F.col("alias_id").alias("canonical_id"), F.col("canonical_id").alias("next_id"))
    return al.join(nxt, "canonical_id").where(F.col("alias_id") != F.col("canonical_id")).select(
        "alias_id", "canonical_id", "next_id")


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids parsed from several lines with different names: ``item, lines, names``.

    ``names`` lists the distinct names in code-point order; the first is the one used
    when recommendations are named.
    """
    a = artists(spark, data_dir)
    per = a.groupBy("item").agg(F.count(F.lit(1)).alias("lines"),
                                F.array_sort(F.collect_set("name")).alias("names"))
    return per.where(F.size("names") > 1).select("item", "lines", "names")
