"""Galaxy catalog jobs: which catalogued objects have images, how their
morphology classes map to training labels, and the image crops that feed
the image models.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import images as img
from tessera.functions.classes import BARRED_ARM_RULES, asset_id_from_name, asset_path, file_name, is_file_of, is_flagged
from tessera.operators import catalog as cat
from tessera.operators.encoding import label_dictionary
from tessera.operators.ranking import cap_per_class
from tessera.session import ship_package
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "galaxy_catalog"),
            read_table(spark, data_dir, "asset_map"),
            read_table(spark, data_dir, "galaxy_images"))


def barred_candidates(catalog: DataFrame, mapping: DataFrame, images: DataFrame,
                      readable_only: bool) -> DataFrame:
    """Catalog objects with an image file, relabelled SB1..SB4 by arm count.
    One row per (label, objid, asset_id) with the raw class."""
    joined = cat.join_catalog_assets(catalog, mapping, ["gz2_class"], BARRED_ARM_RULES)
    with_files = cat.keep_with_files(joined, images, readable_only)
    labelled = cat.relabel(with_files, "gz2_class", BARRED_ARM_RULES)
    return labelled.select("label", "objid", "asset_id", "gz2_class").distinct()


def barred_spiral_slice(spark: SparkSession, data_dir: str, per_label: int = 20) -> DataFrame:
    """Barred spirals with 1-4 arms and no flag that have an image file,
    labelled by arm count, the first ``per_label`` of each label by
    (objid, asset_id)."""
    catalog, mapping, images = _inputs(spark, data_dir)
    rows = barred_candidates(catalog, mapping, images, readable_only=False)
    capped = cap_per_class(rows, ["label"], ["objid", "asset_id"], per_label)
    return capped.select("label", F.col("rank").cast("int"), "objid", "asset_id", "gz2_class")


BARRED_SPIRAL_SLICE_SQL = r"""
WITH files AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(path, '/(0|[1-9][0-9]*)\.jpg$', 1) AS BIGINT) AS asset_id
  FROM galaxy_images WHERE regexp_matches(path, '/(0|[1-9][0-9]*)\.jpg$')
), cand AS (
  SELECT DISTINCT c.objid, m.asset_id, c.gz2_class
  FROM galaxy_catalog c JOIN asset_map m ON c.objid = m.objid AND c.sample = m.sample
  WHERE m.asset_id IN (SELECT asset_id FROM files)
), lab AS (
  SELECT DISTINCT 'SB' || d AS label, objid, asset_id, gz2_class
  FROM cand, (VALUES ('1'), ('2'), ('3'), ('4')) t(d)
  WHERE contains(gz2_class, 'SB') AND contains(gz2_class, d)
    AND NOT regexp_matches(gz2_class, '(?s)\(.\)')
), ranked AS (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY objid, asset_id) AS INTEGER) AS rank,
         objid, asset_id, gz2_class FROM lab
)
SELECT * FROM ranked WHERE rank <= 20
"""


def relabel_by_rules(spark: SparkSession, data_dir: str, rules=BARRED_ARM_RULES) -> DataFrame:
    """Catalog rows relabelled by (pattern, label) rules; flagged classes are
    dropped except under the merger-flag rule."""
    catalog = read_table(spark, data_dir, "galaxy_catalog")
    objects = cat.unique_objects(catalog.filter(cat.matches_any("gz2_class", rules)), ["sample", "gz2_class"])
    return cat.relabel(objects, "gz2_class", rules).select("objid", "sample", "gz2_class", "label").distinct()


RELABEL_BY_RULES_SQL = r"""
SELECT DISTINCT objid, sample, gz2_class, 'SB' || d AS label
FROM galaxy_catalog, (VALUES ('1'), ('2'), ('3'), ('4')) t(d)
WHERE contains(gz2_class, 'SB') AND contains(gz2_class, d)
  AND NOT regexp_matches(gz2_class, '(?s)\(.\)')
"""


def catalog_with_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with their asset ids, where the mapped image file exists."""
    catalog, mapping, images = _inputs(spark, data_dir)
    joined = cat.join_catalog_assets(catalog, mapping, ["gz2_class", "bar_frac_debiased", "merger_frac_debiased"])
    return cat.keep_with_files(joined, images).select(
        "objid", "sample", "asset_id", "gz2_class", "bar_frac_debiased", "merger_frac_debiased")


CATALOG_WITH_IMAGES_SQL = r"""
SELECT DISTINCT c.objid, c.sample, m.asset_id, c.gz2_class, c.bar_frac_debiased, c.merger_frac_debiased
FROM galaxy_catalog c JOIN asset_map m ON c.objid = m.objid AND c.sample = m.sample
WHERE m.asset_id IN (
  SELECT TRY_CAST(regexp_extract(path, '/(0|[1-9][0-9]*)\.jpg$', 1) AS BIGINT) FROM galaxy_images
  WHERE regexp_matches(path, '/(0|[1-9][0-9]*)\.jpg$'))
"""


def asset_ids_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of the image folder with the asset id its name denotes
    (null for stray files) and whether it decoded."""
    return cat.list_image_files(read_table(spark, data_dir, "galaxy_images"))


ASSET_IDS_FROM_FILES_SQL = r"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name,
       CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[0-9]+\.jpg$')
            THEN TRY_CAST(regexp_extract(path, '([0-9]+)\.jpg$', 1) AS BIGINT) END AS asset_id,
       height > 0 AS readable
FROM galaxy_images
"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw morphology class, and how many carry no flag."""
    return cat.class_counts(read_table(spark, data_dir, "galaxy_catalog"))


CLASS_COUNTS_SQL = r"""
SELECT gz2_class, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE gz2_class IS NOT NULL AND NOT regexp_matches(gz2_class, '(?s)\(.\)')) AS BIGINT)
         AS n_unflagged
FROM (SELECT DISTINCT * FROM galaxy_catalog) GROUP BY gz2_class
"""


def confident_votes(spark: SparkSession, data_dir: str, fraction_col: str = "bar_frac_debiased",
                    threshold: float = 0.8) -> DataFrame:
    """Objects whose vote fraction for a feature is strictly above a threshold."""
    return cat.confident(read_table(spark, data_dir, "galaxy_catalog"), fraction_col, threshold)


CONFIDENT_VOTES_SQL = r"""
SELECT DISTINCT objid, gz2_class, bar_frac_debiased AS fraction
FROM galaxy_catalog WHERE bar_frac_debiased > 0.8
"""


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training list of three overlapping cohorts: unflagged barred spirals,
    mergers, and objects that voters are sure have a bar."""
    catalog = read_table(spark, data_dir, "galaxy_catalog").select(
        "objid", "sample", "gz2_class", "bar_frac_debiased", "merger_frac_debiased")
    cls, bar = F.col("gz2_class"), F.col("bar_frac_debiased")
    return cat.union_cohorts(catalog.filter(cls.contains("SB") & ~is_flagged(cls)),
                             catalog.filter(cls.contains("(m)")),
                             catalog.filter((bar > 0.8) & ~F.isnan(bar)))


UNION_COHORTS_SQL = r"""
SELECT DISTINCT objid, sample, gz2_class, bar_frac_debiased, merger_frac_debiased FROM galaxy_catalog
WHERE (contains(gz2_class, 'SB') AND NOT regexp_matches(gz2_class, '(?s)\(.\)'))
   OR contains(gz2_class, '(m)') OR (bar_frac_debiased > 0.8 AND NOT isnan(bar_frac_debiased))
"""


def image_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many galaxies of each catalog sample survive each step towards a
    usable image: mapping, file and readable pixels."""
    return cat.image_coverage(*_inputs(spark, data_dir))


IMAGE_COVERAGE_REPORT_SQL = r"""
WITH o AS (SELECT DISTINCT objid, sample FROM galaxy_catalog),
f AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name, max(height) AS height FROM galaxy_images GROUP BY 1),
m AS (
  SELECT a.objid, a.sample, count(f.name) AS files, count(*) FILTER (WHERE f.height > 0) AS good
  FROM asset_map a LEFT JOIN f ON f.name = CAST(a.asset_id AS VARCHAR) || '.jpg' GROUP BY ALL
)
SELECT o.sample, count(*) AS n_objects, count(m.objid) AS n_mapped,
       count(*) FILTER (WHERE m.objid IS NULL AND o.objid IN (SELECT objid FROM asset_map)) AS n_other_sample,
       count(*) FILTER (WHERE m.files > 0) AS n_with_file, count(*) FILTER (WHERE m.good > 0) AS n_readable
FROM o LEFT JOIN m ON o.objid = m.objid AND o.sample = m.sample GROUP BY ROLLUP (o.sample)
"""


def class_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw classes in code-point order, indexed from 0."""
    return label_dictionary(read_table(spark, data_dir, "galaxy_catalog"), "gz2_class")


CLASS_DICTIONARY_SQL = r"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT gz2_class AS label FROM galaxy_catalog WHERE gz2_class IS NOT NULL)
"""


def asset_paths(spark: SparkSession, data_dir: str, root: str = "out") -> DataFrame:
    """Output path ``root/sample/<asset_id>.png`` of every mapped asset."""
    mapping = read_table(spark, data_dir, "asset_map")
    return mapping.select("asset_id", asset_path(root, F.col("sample"), F.col("asset_id")).alias("path"))


ASSET_PATHS_SQL = r"""
SELECT asset_id, 'out/' || sample || '/' || CAST(asset_id AS VARCHAR) || '.png' AS path FROM asset_map
"""


def readable_id_images(images: DataFrame) -> DataFrame:
    """Decoded image files whose name is an asset id."""
    files = images.withColumn("asset_id", asset_id_from_name(file_name(F.col("path"))))
    return files.filter(is_file_of(file_name(F.col("path")), F.col("asset_id")) & (F.col("height") > 0))


def images_for_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded R,G,B pixels attached to catalog objects whose class starts
    with ``SB``, by asset id."""
    ship_package(spark)
    catalog, mapping, images = _inputs(spark, data_dir)
    objects = cat.unique_objects(catalog, ["sample", "gz2_class"]).filter(F.col("gz2_class").startswith("SB"))
    pairs = objects.join(mapping.select("objid", "sample", "asset_id"), ["objid", "sample"]) \
        .select("objid", "asset_id").distinct()
    files = readable_id_images(images)
    return pairs.join(files, "asset_id").select(
        "objid", "asset_id", "height", "width", F.col("n_channels").alias("channels"),
        img.rgb_interleaved(F.col("data"), F.col("height"), F.col("width"), F.col("n_channels")).alias("pixels"))


def center_crop(spark: SparkSession, data_dir: str, size: int = 24) -> DataFrame:
    """The central ``size`` x ``size`` square of every readable id-named
    image, zero-padded where smaller, in stored channel order."""
    ship_package(spark)
    files = readable_id_images(read_table(spark, data_dir, "galaxy_images"))
    return files.select(
        "asset_id", F.col("n_channels").alias("channels"),
        img.center_crop(F.col("data"), F.col("height"), F.col("width"), F.col("n_channels"), size).alias("pixels"))


def layout_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable id-named image as channel-major R,G,B floats in [0, 1]."""
    ship_package(spark)
    files = readable_id_images(read_table(spark, data_dir, "galaxy_images"))
    return files.select(
        "asset_id", F.col("n_channels").alias("channels"), "height", "width",
        img.unit_planes(F.col("data"), F.col("height"), F.col("width"), F.col("n_channels")).alias("values"))
