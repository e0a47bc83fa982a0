"""Split ratings into training and validation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ratewright.operators.holdout import assign_holdout, flag_known_ids, split_ratings
from ratewright.operators.repeats import null_safe_anti_join
from ratewright.operators.reshape import union_labelled
from ratewright.queries import sql
from ratewright.sources.tables import read_table, read_tables


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of each rating stratum as held out."""
    return assign_holdout(read_table(spark, data_dir, "ratings"))


STRATIFIED_HOLDOUT_SQL = f"WITH {sql.LOG_HOLDOUT} SELECT user_id, movie_id, rating, ts, stratum, held_out FROM drawn"


def cold_start_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the rating log `training` and each test row `validation`, or `moved` if its user or movie is unseen."""
    ratings, test_ratings = read_tables(spark, data_dir, "ratings", "test_ratings")
    split_label = when(col("known"), "validation").otherwise("moved")
    holdout = flag_known_ids(test_ratings.drop("test_id"), ratings).select(
        *ratings.columns, split_label.alias("split")
    )
    return ratings.withColumn("split", lit("training")).unionByName(holdout)


COLD_START_REPAIR_SQL = f"""WITH {sql.FLAGGED_TEST_RATINGS}
SELECT *, 'training' AS split FROM ratings
UNION ALL SELECT user_id, movie_id, rating, ts, CASE WHEN known THEN 'validation' ELSE 'moved' END FROM marked_tests"""


def training_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a stratified 10% of the rating log for validation, moving cold-start rows back to training."""
    return union_labelled(
        split_ratings(read_table(spark, data_dir, "ratings"))._asdict(), "split"
    )


TRAINING_VALIDATION_SPLIT_SQL = f"""WITH {sql.LOG_HOLDOUT}, {sql.REPAIRED}
SELECT 'training' AS split, * FROM training UNION ALL SELECT 'validation', * FROM validation"""


def rows_absent_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows that are not in the rating log, to prevent data leakage during evaluation."""
    return null_safe_anti_join(*read_tables(spark, data_dir, "test_ratings", "ratings"))


ROWS_ABSENT_FROM_TRAINING_SQL = """
SELECT t.* FROM test_ratings t ANTI JOIN ratings r
ON r.user_id = t.user_id AND r.movie_id = t.movie_id
   AND r.rating IS NOT DISTINCT FROM t.rating AND r.ts IS NOT DISTINCT FROM t.ts"""
