"""Predict the task of a time entry from its notes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    log2,
    size,
    struct,
)

from tallyworks import defaults
from tallyworks.functions.text import has_text, words
from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import top_n_per_key
from tallyworks.plans.time_tracking import get_current_entries, get_current_names
from tallyworks.sources.storage import (
    get_job_folder,
    materialize_with_metrics,
    observe_metrics,
    scratch_table,
)
from tallyworks.sources.tables import Tables

COUNT_SCHEMA = "term string, task string, uses bigint"

# Sentinel term added to every entry. Its counts give the number of entries per task (the class priors).
EVERY_ENTRY = "*"


def entry_terms() -> Column:
    """Return an entry's terms: the distinct words in its notes, a log2 bucket of its hours and the sentinel term."""
    duration_bucket = concat_ws(":", lit("hours"), F.round(log2("rounded_hours")))
    return concat(
        array_distinct(words("notes")), array(duration_bucket, lit(EVERY_ENTRY))
    )


def count_terms(training: DataFrame) -> DataFrame:
    """Count entries per term and task. This table is the model, so it scales to any number of terms and tasks."""
    exploded_terms = training.select(explode("terms").alias("term"), "task")
    return exploded_terms.groupBy("term", "task").agg(count("*").alias("uses"))


def predict_tasks(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``terms`` with a naive Bayes ``predicted_task``, which is null only if ``counts`` is empty.

    An entry's candidates are the most frequent task for each of its in-vocabulary terms. Only these candidates
    are scored, each against all of those terms.
    """
    top_tasks = top_n_per_key(counts, ["term"], [desc("uses"), "task"]).select(
        "term", "task"
    )
    top_tasks, metrics = materialize_with_metrics(top_tasks, terms=count("*"))
    if not metrics["terms"]:
        return entries.drop("terms").withColumn(
            "predicted_task", lit(None).cast("string")
        )
    exploded_terms = entries.select(
        struct(*entries.drop("terms").columns).alias("entry"),
        explode("terms").alias("term"),
    )
    in_vocab = skew_join(exploded_terms, top_tasks, "term").groupBy("entry")
    in_vocab = in_vocab.agg(
        collect_list("term").alias("terms"), collect_set("task").alias("tasks")
    )
    candidates = in_vocab.select("entry", "terms", explode("tasks").alias("task"))
    pairs = candidates.select(
        "entry",
        "task",
        (size("terms") - 1).alias("length"),
        explode("terms").alias("term"),
    )
    matched = skew_join(pairs, counts, ["term", "task"]).groupBy(
        "entry", "task", "length"
    )
    # Decimal sums are order-independent, so ties are always broken by task name.
    log_counts = matched.agg(
        F.sum(log1p("uses").cast("decimal(18, 9)")).alias("evidence")
    )
    task_totals = (
        counts.where(col("term") != EVERY_ENTRY)
        .groupBy("task")
        .agg(F.sum("uses").alias("size"))
    )
    neg_log_prob = col("length") * log(col("size") + metrics["terms"]) - col("evidence")
    best_task = F.min(struct(neg_log_prob.alias("surprise"), "task"))["task"].alias(
        "predicted_task"
    )
    return (
        skew_join(log_counts, task_totals, "task")
        .groupBy("entry")
        .agg(best_task)
        .select("entry.*", "predicted_task")
    )


def predict_entry_task(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = defaults.TRAINING_CUTOFF,
    retrain: bool = False,
) -> DataFrame:
    """Train on entries before ``cutoff`` that have notes and a task, and predict a task for other entries with notes.

    A model saved in ``output_dir`` is reused unless ``retrain`` is set. The summary reports the accuracy on
    held-out entries that have a task, along with that of a majority-class baseline.
    """
    tables = Tables(spark, data_dir)
    folder = get_job_folder(spark, output_dir, "predict_entry_task")
    entries_with_notes = get_current_entries(tables.read("time_entries")).where(
        has_text("notes")
    )
    entries_with_notes = skew_join(
        entries_with_notes, get_current_names(tables)["task_id"], "task_id", "left"
    )
    is_training = (col("task").isNotNull() & (col("spent_date") < cutoff)).eqNullSafe(
        True
    )
    entries = entries_with_notes.select(
        col("id").alias("time_entry_id"),
        "task",
        entry_terms().alias("terms"),
        is_training.alias("trains"),
    )
    with scratch_table(entries) as entries:
        model_folder = folder / f"counts-{cutoff}"
        if retrain or not (model_folder / "_SAVED").exists():
            model_folder.store(count_terms(entries.where("trains")))
            (model_folder / "_SAVED").write_text()
        counts = model_folder.load(COUNT_SCHEMA)
        scored = predict_tasks(entries.where(~col("trains")).drop("trains"), counts)
        top_row = (
            counts.where(col("term") == EVERY_ENTRY)
            .orderBy(desc("uses"), "task")
            .first()
        )
        majority_task = top_row.task if top_row else None
        predictions, observation = observe_metrics(
            scored.select("time_entry_id", "task", "predicted_task"),
            held_out=count("task"),
            accuracy=avg((col("task") == col("predicted_task")).cast("int")),
            baseline_accuracy=avg((col("task") == lit(majority_task)).cast("int")),
        )
        stored = (folder / "predictions").store(predictions)
    folder.report(**observation.get)
    return stored
