"""Reports on available certifications: validity periods, graduate outcomes, occupations and shared skill blocks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    posexplode,
)

from certifeed.functions.dates import parse_dmy
from certifeed.functions.text import comparison_key
from certifeed.operators.columns import prevent_inlining
from certifeed.operators.dedupe import top_n_per_key
from certifeed.operators.skew import skew_join
from certifeed.registry.relations import (
    extract_establishments,
    is_active,
    level_or_unknown,
    occupation_codes,
)
from certifeed.registry.schema import BLOCKS, FICHES, LEVEL, NUMBER, PARTNERS
from certifeed.sources.tables import read_table, read_tables


def expiring_certifications(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2025, 6, 1),
    horizon_days: int = 365,
) -> DataFrame:
    """List active certifications that have expired or expire soon, with a partner count and a replacement flag.

    A replacement is a linked active certification with a later end date.
    """
    fiches, partners = read_tables(spark, data_dir, FICHES, PARTNERS)
    active_fiches = fiches.where(is_active()).select(
        NUMBER,
        parse_dmy(col("date_fin_enregistrement")).alias("end_date"),
        "correspondances",
    )
    days_left = datediff("end_date", lit(report_date))
    expiring = active_fiches.withColumn("days_left", days_left).where(
        days_left <= horizon_days
    )
    links = expiring.select(NUMBER, explode("correspondances").alias("linked"))
    linked_end_dates = skew_join(
        links,
        active_fiches.selectExpr(f"{NUMBER} AS linked", "end_date AS linked_end"),
        ["linked"],
    )
    return (
        expiring.join(
            linked_end_dates.groupBy(NUMBER).agg(
                F.max("linked_end").alias("linked_end")
            ),
            NUMBER,
            "left",
        )
        .join(
            partners.groupBy(NUMBER).agg(count("*").alias("partners")), NUMBER, "left"
        )
        .selectExpr(
            NUMBER,
            "end_date",
            "days_left",
            "coalesce(partners, 0) AS partner_count",
            "coalesce(linked_end > end_date, false) AS has_replacement",
        )
    )


def fiches_in_force_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the certifications in force, started and ended per month and level.

    Each fiche emits a start and an end event rather than one row per month. The running total and
    gap filling then operate on monthly aggregates, whose size is bounded by the date range.
    """
    intervals = read_table(spark, data_dir, FICHES).select(
        level_or_unknown(),
        parse_dmy(col("date_effet")).alias("first_day"),
        parse_dmy(col("date_fin_enregistrement")).alias("last_day"),
    )
    events = intervals.where("first_day <= last_day").selectExpr(
        "niveau", "stack(2, first_day, true, last_day, false) AS (day, starts)"
    )
    monthly_counts = events.groupBy(
        "niveau", expr("year(day) * 12 + month(day) - 1 AS event_month")
    ).agg(expr("count_if(starts) AS started"), expr("count_if(NOT starts) AS ended"))
    level_window = Window.partitionBy("niveau").orderBy("event_month")
    running_totals = monthly_counts.withColumns(
        {
            "continuing": F.sum(col("started") - col("ended")).over(level_window),
            "quiet_until": coalesce(
                lead("event_month").over(level_window) - 1, "event_month"
            ),
        }
    )
    filled_months = running_totals.selectExpr(
        "*",
        "explode(sequence(event_month, if(continuing > 0, quiet_until, event_month))) AS month_no",
    )
    return filled_months.selectExpr(
        "make_date(month_no DIV 12, month_no % 12 + 1, 1) AS month_start",
        "niveau",
        "continuing + if(month_no = event_month, ended, 0) AS in_force",
        "if(month_no = event_month, started, 0) AS started",
        "if(month_no = event_month, ended, 0) AS ended",
    )


def graduates_by_year_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum graduates per year and level, with their six-month employment rate weighted by cohort size."""
    yearly_stats = read_table(spark, data_dir, FICHES).select(
        level_or_unknown(),
        col("statistiques.annee").alias("years"),
        posexplode("statistiques").alias("place", "entry"),
    )
    is_first_for_year = array_position("years", col("entry.annee")) == col("place") + 1
    valid_stats = yearly_stats.where(
        col("entry.annee").rlike(r"\A[0-9]{4}\z") & is_first_for_year
    ).select("niveau", "entry.*")
    weight = expr(
        "if(certifies > 0 AND insertion_6mois BETWEEN 0 AND 100, double(certifies), NULL)"
    )
    return valid_stats.groupBy("annee", "niveau").agg(
        count("*").alias("fiche_count"),
        expr("coalesce(sum(certifies), 0) AS graduates"),
        expr("coalesce(sum(certifies_vae), 0) AS graduates_vae"),
        (F.sum(weight * col("insertion_6mois")) / F.sum(weight)).alias(
            "employment_rate"
        ),
    )


def top_fiches_per_occupation(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top N active certifications per occupation, ranked by number of partner establishments."""
    fiches, partners = read_tables(spark, data_dir, FICHES, PARTNERS)
    establishment_counts = (
        extract_establishments(partners, "siret_partenaire")
        .groupBy(NUMBER)
        .agg(count_distinct("siret").alias("establishment_count"))
    )
    active_fiches = (
        fiches.where(is_active())
        .join(establishment_counts, NUMBER, "left")
        .fillna(0, ["establishment_count"])
    )
    fiche_occupations = active_fiches.select(
        explode(occupation_codes()).alias("rome_code"),
        NUMBER,
        "intitule",
        "establishment_count",
    )
    ranked = top_n_per_key(
        fiche_occupations, ["rome_code"], [desc("establishment_count"), NUMBER], top_n
    )
    return ranked.select(
        "rome_code", "place", NUMBER, "intitule", "establishment_count"
    )


def shared_skill_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skill blocks shared by multiple certifications, which can help learners transfer between them."""
    blocks, fiches = read_tables(spark, data_dir, BLOCKS, FICHES)
    block_labels = blocks.select(
        NUMBER,
        prevent_inlining(comparison_key("bloc_competences_libelle")).alias("label"),
    ).dropna()
    block_counts = block_labels.groupBy("label", NUMBER).agg(count("*").alias("blocks"))
    return (
        skew_join(block_counts, fiches.select(NUMBER, "actif", LEVEL), [NUMBER])
        .groupBy("label")
        .agg(
            F.sum("blocks").alias("block_count"),
            count("*").alias("fiche_count"),
            count_if(is_active()).alias("active_fiches"),
            count_distinct(LEVEL).alias("level_count"),
            F.min(NUMBER).alias("first_fiche"),
        )
        .where("fiche_count > 1")
    )
