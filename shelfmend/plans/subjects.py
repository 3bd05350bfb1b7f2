"""Subject jobs and reports over a catalog folder.

The subject job tidies labels in three guarded steps (trim spaces, capitalize
the first letter, remove one trailing period), then splits compound labels on
``--``, ``->`` and `` / `` in that order and relinks their books to the pieces.
Each public function takes ``(spark, catalog)`` and returns a DataFrame;
``run_subject_job`` is the whole job with its writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmend.functions.labels import SEPARATORS
from shelfmend.operators import clean as C
from shelfmend.operators import merge as M
from shelfmend.operators import split as S
from shelfmend.operators.keys import with_match_key
from shelfmend.operators.profile import distinct_pairs
from shelfmend.session import materialize
from shelfmend.sources.catalog import Source, read_table
from shelfmend.sources.versions import latest_version, publish

LABEL_OUTPUT = ["id", "name", "created_at", "updated_at"]


def _subjects(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "subjects")


def _links(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "book_subject")


# ---------------------------------------------------------------- cleaning


def subject_trim(spark: SparkSession, source: Source) -> DataFrame:
    """Labels with leading/trailing spaces trimmed, unless the new name is taken."""
    return C.trim_labels(_subjects(spark, source)).labels.select("id", "name")


def subject_capitalize(spark: SparkSession, source: Source) -> DataFrame:
    """Labels starting with a-z get a capital first letter, unless the new name is taken."""
    return C.capitalize_labels(_subjects(spark, source)).labels.select("id", "name")


def subject_strip_period(spark: SparkSession, source: Source) -> DataFrame:
    """Labels lose one trailing period, unless the new name is taken."""
    return C.strip_label_period(_subjects(spark, source)).labels.select("id", "name")


def subject_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Labels after the three guarded cleaning steps."""
    return C.clean_labels(_subjects(spark, source)).labels.select(*LABEL_OUTPUT)


def subject_clean_unguarded(spark: SparkSession, source: Source) -> DataFrame:
    """Labels after the three cleaning steps with every rename applied."""
    return C.clean_labels(_subjects(spark, source), guard=False).labels.select("id", "name")


def subject_clean_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Renames the cleaning guards refused, for editors to merge by hand."""
    return C.clean_collisions(C.clean_labels(_subjects(spark, source)))


# ---------------------------------------------------------------- one split pass


def compound_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """For each separator, the labels it would split (before any change)."""
    subjects = _subjects(spark, source)
    parts = [
        S.compound_labels(subjects, sep).select(F.lit(sep).alias("separator"), "id", "name") for sep in SEPARATORS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def subject_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """The cleaned, distinct '--' pieces of every compound label."""
    compounds = S.compound_labels(_subjects(spark, source), "--")
    return S.explode_pieces(compounds, "--").withColumnRenamed("compound_id", "id")


def _first_pass(spark: SparkSession, source: Source) -> tuple[DataFrame, S.SplitPass]:
    subjects = _subjects(spark, source)
    return subjects, S.split_pass(subjects, "--", S.highest_id(subjects))


def subject_piece_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Each '--' piece with the label id it links to, and whether that label is new."""
    return _first_pass(spark, source)[1].pieces


def new_subject_labels(spark: SparkSession, source: Source) -> DataFrame:
    """The labels a '--' pass creates for pieces no label has."""
    return _first_pass(spark, source)[1].new_labels


def subject_split_one_separator(spark: SparkSession, source: Source) -> DataFrame:
    """Labels after one '--' split pass."""
    return _first_pass(spark, source)[1].labels.select("id", "name")


def split_subject_links(spark: SparkSession, source: Source) -> DataFrame:
    """book_subject after one '--' split pass."""
    subjects, step = _first_pass(spark, source)
    id_map = S.settle_id_map(S.compose_id_map(None, step, subjects.select("id")))
    return S.relink(_links(spark, source), id_map)


# ---------------------------------------------------------------- three passes


def subject_split_cascade(spark: SparkSession, source: Source) -> DataFrame:
    """Labels after splitting on '--', then '->', then ' / ' (no cleaning first)."""
    return S.split_labels(_subjects(spark, source)).labels.select("id", "name")


def subject_split_cascade_links(spark: SparkSession, source: Source) -> DataFrame:
    """book_subject after the three split passes (no cleaning first)."""
    cascade = S.split_labels(_subjects(spark, source))
    return S.relink(_links(spark, source), cascade.id_map)


def retired_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Every label the three split passes remove, with the separator of its pass."""
    cascade = S.split_labels(_subjects(spark, source))
    parts = [p.compounds.select(F.lit(p.separator).alias("separator"), "id", "name") for p in cascade.passes]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- the whole job


@dataclass(frozen=True)
class SubjectJob:
    """Everything one run of the subject job produces."""

    cleaned: C.CleanResult
    cascade: S.Cascade
    links: DataFrame  # input links
    links_out: DataFrame

    @property
    def labels(self) -> DataFrame:
        return self.cascade.labels


def normalize_labels(subjects: DataFrame, links: DataFrame, guard: bool = True, mark: int | None = None) -> SubjectJob:
    """Clean, then split the labels; relink the books once through the composed id map."""
    cleaned = C.clean_labels(subjects, guard=guard)
    cascade = S.split_labels(cleaned.labels, mark=mark)
    return SubjectJob(cleaned, cascade, links, S.relink(links, cascade.id_map))


def final_labels(subjects: DataFrame, job: SubjectJob) -> DataFrame:
    """``subject_id`` with ``id`` and ``name`` of each final label that its links end on, if there are any.

    All links to one id end alike, so one for each id is relinked here instead of the whole link table.
    """
    ids = subjects.select("id").union(job.labels.select("id")).distinct()
    ends = S.relink(ids.select(F.col("id").alias("subject_id"), F.col("id").alias("end")), job.cascade.id_map, "end")
    return ends.distinct().join(job.labels.select(F.col("id").alias("end"), "name"), "end").select("subject_id", F.col("end").alias("id"), "name")


def _job(spark: SparkSession, source: Source, guard: bool = True) -> SubjectJob:
    return normalize_labels(_subjects(spark, source), _links(spark, source), guard=guard)


def subject_normalize_job(spark: SparkSession, source: Source) -> DataFrame:
    """Final labels of the subject job (split labels have NULL timestamps)."""
    return _job(spark, source).labels.select(*LABEL_OUTPUT)


def subject_normalize_links(spark: SparkSession, source: Source) -> DataFrame:
    """Final book_subject of the subject job."""
    return _job(spark, source).links_out.select("book_id", "subject_id")


def normalized_subject_links_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Final book_subject with each book-subject pair kept once."""
    return distinct_pairs(subject_normalize_links(spark, source), "subject_id", _links(spark, source).count())


def subject_id_map(spark: SparkSession, source: Source) -> DataFrame:
    """Every input subject id with the final label ids its links end on, and how many copies."""
    subjects = _subjects(spark, source)
    cleaned = C.clean_labels(subjects)
    cascade = S.split_labels(cleaned.labels)
    return S.full_id_map(subjects, cascade.id_map)


def subject_normalize_unguarded(spark: SparkSession, source: Source) -> DataFrame:
    """The subject job for catalogs that allow repeated label names."""
    return _job(spark, source, guard=False).labels.select(*LABEL_OUTPUT)


def job_summary(job: SubjectJob) -> DataFrame:
    """Six rows of per-step counts: renames applied and skipped, compounds split, labels created.

    Link counts after each pass are worked out from per-label link counts and the
    id map, so the link table is aggregated once rather than rewritten per pass.
    """
    spark = job.links.sparkSession
    counts = materialize(job.links.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    per_label = counts.filter(F.col("subject_id").isNotNull())
    rows = []
    for seq, step in enumerate(job.cleaned.steps, start=1):
        rows.append((seq, step.step, step.applied.count(), step.skipped.count(), None, total))
    for offset, (split, id_map) in enumerate(zip(job.cascade.passes, job.cascade.maps)):
        counted = id_map.join(per_label, id_map["old_id"] == per_label["subject_id"])
        gained = counted.agg(F.sum(F.col("n") * F.col("copies"))).first()[0] or 0
        lost = counted.select("old_id", "n").distinct().agg(F.sum("n")).first()[0] or 0
        rows.append(
            (4 + offset, f"split {split.separator}", split.compounds.count(), None, split.new_labels.count(),
             total - lost + gained)
        )
    schema = "seq int, step string, applied long, skipped long, new_labels long, links_after long"
    return spark.createDataFrame(rows, schema)


def subject_normalize_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Per-step counts of the subject job, for run logs."""
    return job_summary(_job(spark, source))


def subject_job_rerun(spark: SparkSession, source: Source) -> DataFrame:
    """Summary of a second run of the subject job over the first run's output.

    The first run's labels are already stored by its last split pass; its links
    are read once, by the summary's per-label count, so they are not stored.
    """
    first = _job(spark, source)
    second = normalize_labels(first.labels, first.links_out, mark=first.cascade.mark)
    return job_summary(second)


# ---------------------------------------------------------------- merging labels by key


def merge_subjects_by_key(subjects: DataFrame, links: DataFrame) -> M.MergeResult:
    """The author merge rules applied to labels: keys from names, most-linked label survives."""
    keyed = with_match_key(subjects, key_col="normalized_name")
    return M.merge_by_key(keyed, links, M.SUBJECT_COLUMNS)


def subject_merge_by_key(spark: SparkSession, source: Source) -> DataFrame:
    """Labels left after merging labels that share a match key."""
    result = merge_subjects_by_key(_subjects(spark, source), _links(spark, source))
    return result.entities.select(*LABEL_OUTPUT)


def subject_merge_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Each match key that several labels hold, with their spellings and the label that survives."""
    result = merge_subjects_by_key(_subjects(spark, source), _links(spark, source))
    return result.duplicates.join(result.survivors, "normalized_name").select("normalized_name", "names", "main_subject_id")


def subject_merge_by_key_links(spark: SparkSession, source: Source) -> DataFrame:
    """book_subject with links of merged-away labels repointed to their survivor."""
    result = merge_subjects_by_key(_subjects(spark, source), _links(spark, source))
    return result.links.select("book_id", "subject_id")


def subject_normalize_then_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Clean and split labels, then merge the final labels that share a match key."""
    job = _job(spark, source)
    result = merge_subjects_by_key(job.labels, job.links_out)
    return result.entities.select(*LABEL_OUTPUT)


# ---------------------------------------------------------------- link reports


def subject_link_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Book links per label (0 when none)."""
    counted = M.link_counts(_subjects(spark, source).select("id", "name"), _links(spark, source), M.SUBJECT_COLUMNS)
    return counted.select("id", "name", "link_count")


def top_subjects_by_links(spark: SparkSession, source: Source, top: int = 100) -> DataFrame:
    """The labels with the most book links (top 100), ranked."""
    order = [F.col("link_count").desc(), F.col("id").asc()]
    best = subject_link_counts(spark, source).orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "name", "link_count"
    )


# ---------------------------------------------------------------- the job with its writes


def run_subject_job(spark: SparkSession, source: Source, target_dir: str, guard: bool = True) -> dict[str, str]:
    """Run the subject job and publish its tables in ``target_dir``; return the path of each.

    New labels get ids above all that earlier runs into the same target gave out.
    """
    earlier = latest_version(spark, target_dir)
    mark = earlier.highest_subject_id if earlier else None
    job = normalize_labels(_subjects(spark, source), _links(spark, source), guard=guard, mark=mark)
    tables = {"subjects": job.labels, "book_subject": job.links_out, "subject_id_map": job.cascade.id_map}
    return publish(spark, tables, target_dir, job.cascade.mark).paths(tables)


def run_subject_merge(spark: SparkSession, source: Source, target_dir: str) -> dict[str, str]:
    """Merge labels by key and publish labels, repointed links and both audit tables."""
    result = merge_subjects_by_key(_subjects(spark, source), _links(spark, source))
    tables = {
        "subjects": result.entities.drop("normalized_name"),
        "book_subject": result.links,
        "subjects_duplicates": result.duplicates,
        "subjects_main": result.survivors,
    }
    return publish(spark, tables, target_dir).paths(tables)


# ---------------------------------------------------------------- result SQL
# Standard SQL over tables named subjects and book_subject, stating what the
# queries above return. Tests run them in an embedded SQL engine and compare.

_TRIM_PROPOSAL = "CASE WHEN name LIKE ' %' OR name LIKE '% ' THEN trim(name, ' ') END"
_CAPITALIZE_PROPOSAL = (
    "CASE WHEN regexp_matches(name, '^[a-z]') THEN upper(substr(name, 1, 1)) || substr(name, 2) END"
)
_STRIP_PERIOD_PROPOSAL = "CASE WHEN name LIKE '%.' THEN substr(name, 1, length(name) - 1) END"


def _guarded_step_sql(source: str, proposal: str) -> str:
    """One guarded rename over the relation ``source`` (id, name)."""
    return f"""
    SELECT s.id, COALESCE(w.proposed, s.name) AS name
    FROM {source} s
    LEFT JOIN (
      SELECT min(id) AS id, proposed FROM (
        SELECT id, {proposal} AS proposed FROM {source}
      ) p
      WHERE proposed IS NOT NULL
        AND proposed NOT IN (SELECT name FROM {source} WHERE name IS NOT NULL)
      GROUP BY proposed
    ) w ON w.id = s.id"""


def _unguarded_step_sql(source: str, proposal: str) -> str:
    return f"SELECT id, COALESCE({proposal}, name) AS name FROM {source}"


SUBJECT_TRIM_SQL = _guarded_step_sql("subjects", _TRIM_PROPOSAL)
SUBJECT_CAPITALIZE_SQL = _guarded_step_sql("subjects", _CAPITALIZE_PROPOSAL)
SUBJECT_STRIP_PERIOD_SQL = _guarded_step_sql("subjects", _STRIP_PERIOD_PROPOSAL)

SUBJECT_CLEAN_SQL = f"""
WITH trimmed AS ({_guarded_step_sql("subjects", _TRIM_PROPOSAL)}),
capitalized AS ({_guarded_step_sql("trimmed", _CAPITALIZE_PROPOSAL)}),
stripped AS ({_guarded_step_sql("capitalized", _STRIP_PERIOD_PROPOSAL)})
SELECT id, stripped.name, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM stripped JOIN subjects USING (id)
"""

SUBJECT_CLEAN_UNGUARDED_SQL = f"""
WITH trimmed AS ({_unguarded_step_sql("subjects", _TRIM_PROPOSAL)}),
capitalized AS ({_unguarded_step_sql("trimmed", _CAPITALIZE_PROPOSAL)})
{_unguarded_step_sql("capitalized", _STRIP_PERIOD_PROPOSAL)}
"""


def _skipped_sql(step: str, source: str, proposal: str) -> str:
    return f"""
    SELECT '{step}' AS step, id, name, proposed AS proposed_name FROM (
      SELECT id, name, {proposal} AS proposed,
             row_number() OVER (PARTITION BY {proposal} ORDER BY id) AS pick,
             {proposal} IN (SELECT name FROM {source} WHERE name IS NOT NULL) AS taken
      FROM {source}
    ) p
    WHERE proposed IS NOT NULL AND (taken OR pick > 1)"""


SUBJECT_CLEAN_COLLISIONS_SQL = f"""
WITH trimmed AS ({_guarded_step_sql("subjects", _TRIM_PROPOSAL)}),
capitalized AS ({_guarded_step_sql("trimmed", _CAPITALIZE_PROPOSAL)})
{_skipped_sql("trim", "subjects", _TRIM_PROPOSAL)}
UNION ALL {_skipped_sql("capitalize", "trimmed", _CAPITALIZE_PROPOSAL)}
UNION ALL {_skipped_sql("strip_period", "capitalized", _STRIP_PERIOD_PROPOSAL)}
"""

COMPOUND_SUBJECTS_SQL = """
SELECT t.separator, s.id, s.name
FROM subjects s, (VALUES ('--'), ('->'), (' / ')) AS t(separator)
WHERE strpos(s.name, t.separator) > 0
"""

SUBJECT_LINK_COUNTS_SQL = """
SELECT s.id, s.name, COALESCE(c.n, 0) AS link_count
FROM subjects s
LEFT JOIN (
  SELECT subject_id, count(*) AS n FROM book_subject WHERE subject_id IS NOT NULL GROUP BY subject_id
) c ON c.subject_id = s.id
"""

TOP_SUBJECTS_BY_LINKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY link_count DESC, id) AS INTEGER) AS rank, id, name, link_count
FROM ({SUBJECT_LINK_COUNTS_SQL}) c
QUALIFY rank <= 100
"""


# ---------------------------------------------------------------- resuming a stopped split


def resume_subject_split(
    labels: DataFrame, links: DataFrame, journal: DataFrame, stopped_at: str = "--"
) -> tuple[DataFrame, DataFrame]:
    """Finish a split that stopped during the ``stopped_at`` pass; return final labels and links.

    ``journal`` holds the ``compound_id`` of every compound whose piece links are already in ``links``.
    """
    cascade = S.resume_split(labels, journal, stopped_at=stopped_at)
    return cascade.labels, S.relink(links, cascade.id_map)
