"""The exploratory report on the customer snapshot: its quality, its distributions and what goes with churn."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, when

from holdfast.functions import labels
from holdfast.operators import comparison, correlation, outliers, profiling
from holdfast.schema import (
    ATTRIBUTES,
    CATEGORIES,
    CUSTOMER_ID,
    ATTRITION_FLAG,
    LABEL,
    MEASURES,
)
from holdfast.session import run_concurrently, resolve_output_dir
from holdfast.sources.store import Table
from holdfast.sources.tables import read_customers

# What makes up a customer's record. The analysis covers these columns and the label derived from the flag.
RECORD_COLUMNS = (ATTRITION_FLAG, *ATTRIBUTES)
SEGMENT_VARIABLES = ("dependent_count", *CATEGORIES)
COMPARED_MEASURES = (
    "total_trans_amt",
    "total_trans_ct",
    "total_revolving_bal",
    "customer_age",
    "months_on_book",
    "credit_limit",
    "avg_utilization_ratio",
    "total_relationship_count",
)
NUM_TOP_CORRELATIONS = 5


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's columns, whether each is text or numeric, and how many values it lacks."""
    return profiling.build_column_profile(read_customers(spark, data_dir))


def profile_unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'Unknown' entries that hide missing data in each text column."""
    return profiling.count_unknown_values(
        read_customers(spark, data_dir), analysed_columns=len(RECORD_COLUMNS) + 1
    )


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers whose record repeats that of a customer with a smaller id."""
    return profiling.find_duplicate_records(
        read_customers(spark, data_dir), CUSTOMER_ID, RECORD_COLUMNS
    )


def profile_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's exact quartiles, and its outliers by the interquartile rule."""
    return outliers.summarize_outliers(read_customers(spark, data_dir), MEASURES)


def iqr_outliers_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Each measure's outliers from approximate quartiles, for tables too large to sort."""
    return outliers.summarize_outliers_approx(
        read_customers(spark, data_dir), MEASURES, rank_error
    )


def flag_outlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers with outlying measures, to be looked into or filtered out."""
    flagged = outliers.with_outlier_flags(read_customers(spark, data_dir), MEASURES)
    return flagged.filter(col("outlier_count") > 0).select(
        CUSTOMER_ID, "outlier_measures", "outlier_count"
    )


def filter_outlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot without the customers of :func:`flag_outlier_customers`, for models that outliers would sway."""
    flagged = outliers.with_outlier_flags(read_customers(spark, data_dir), MEASURES)
    return flagged.filter(col("outlier_count") == 0).select(
        CUSTOMER_ID, *RECORD_COLUMNS
    )


def box_stats_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the compared measures, for churned and for retained customers."""
    labelled = (
        read_customers(spark, data_dir)
        .filter(labels.has_valid_flag())
        .withColumn(LABEL, labels.mapped_label())
    )
    return outliers.box_plot(labelled, COMPARED_MEASURES, by=[LABEL])


def box_stats_age_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of customer age for each gender."""
    return outliers.box_plot(
        read_customers(spark, data_dir), ["customer_age"], by=["gender"]
    ).drop("measure")


def age_histogram_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ages of churned and of retained customers in one-year bins, each scaled to sum to one."""
    return comparison.compute_histogram(
        read_customers(spark, data_dir).filter(labels.has_valid_flag()),
        ATTRITION_FLAG,
        "customer_age",
    )


def age_density_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth age density curve for churned and for retained customers."""
    flagged = read_customers(spark, data_dir).filter(labels.has_valid_flag())
    return comparison.estimate_kernel_density(
        flagged, ATTRITION_FLAG, "customer_age"
    ).withColumnRenamed("point", "age")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn rate at every level of six customer traits, ranked within each trait."""
    return comparison.compute_churn_rates(
        read_customers(spark, data_dir), labels.mapped_label(), SEGMENT_VARIABLES
    )


def churn_rate_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income bands ranked by churn rate, beside the overall rate. Odd flags count as retained here."""
    rates = comparison.compute_churn_rates(
        read_customers(spark, data_dir), labels.training_label(), ["income_category"]
    )
    overall_percent = (100 * col("overall_rate")).alias("overall_percent")
    return rates.select(
        col("level").alias("income_category"), "churn_rate", overall_percent, "rank"
    )


def churn_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the compared measures differ between churned and retained customers, and by how much."""
    return comparison.run_t_tests(
        read_customers(spark, data_dir), labels.mapped_label(), COMPARED_MEASURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Pearson correlation of every pair among the measures and the churn label."""
    labelled = read_customers(spark, data_dir).withColumn(LABEL, labels.mapped_label())
    return correlation.compute_correlation_matrix(labelled, (*MEASURES, LABEL))


def top_churn_correlations(
    spark: SparkSession, data_dir: str, count: int = NUM_TOP_CORRELATIONS
) -> DataFrame:
    """The measures most correlated with churn."""
    labelled = read_customers(spark, data_dir).withColumn(LABEL, labels.mapped_label())
    with_label = correlation.compute_correlations(
        labelled, ((measure, LABEL) for measure in MEASURES)
    )
    return correlation.get_top_correlations(with_label, LABEL, count)


def redundant_measure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of measures so strongly correlated that one of the two can be dropped."""
    return correlation.find_redundant_pairs(read_customers(spark, data_dir), MEASURES)


def eda_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every section of the exploratory report as a table, and return the headline findings in one row."""
    out = resolve_output_dir(spark, out_dir, "eda_findings")

    def publish(section) -> DataFrame:
        return Table(spark, f"{out}/{section.__name__}").replace(
            section(spark, data_dir)
        )

    sections = (
        profile_unknown_values,
        profile_duplicate_rows,
        churn_group_tests,
        correlation_matrix,
        churn_rate_by_segment,
        profile_iqr_outliers,
    )
    unknown, duplicates, tests, matrix, _, _ = run_concurrently(
        spark, [partial(publish, section) for section in sections]
    )
    Table(spark, f"{out}/top_churn_correlations").replace(
        correlation.get_top_correlations(matrix, LABEL, NUM_TOP_CORRELATIONS)
    )

    strongest = (
        tests.dropna(subset="t_statistic")
        .orderBy(F.abs("t_statistic").desc(), "measure")
        .limit(1)
    )
    totals = read_customers(spark, data_dir).agg(
        F.count("*").alias("customers"), avg(labels.mapped_label()).alias("churn_rate")
    )
    unknown_percent = coalesce(
        unknown.agg(F.max("total_percent")).scalar(), when(col("customers") > 0, 0.0)
    )
    return totals.select(
        "*",
        unknown_percent.alias("unknown_percent"),
        duplicates.agg(F.count("*")).scalar().alias("duplicate_rows"),
        tests.agg(count_if("significant").cast("int"))
        .scalar()
        .alias("significant_measures"),
        strongest.select("measure").scalar().alias("top_measure"),
        strongest.select("difference").scalar().alias("top_difference"),
    )
