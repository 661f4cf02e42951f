"""Pilot evaluation: arms, covariate balance, matching and difference-in-differences.

Results describe association unless the design assumptions hold; the decision table states
each check next to its threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import month_start
from arrears.operators.links import master_borrower
from arrears.operators.ranking import shuffled_places

TREATMENT, CONTROL = "TREATMENT", "CONTROL"


def pilot_arms(targeting: DataFrame) -> DataFrame:
    """Each account's arm when all its non-null arms agree; mixed or armless accounts are left out."""
    return (targeting.filter(F.col("pilot_arm").isNotNull()).groupBy("account_id")
                     .agg(F.min("pilot_arm").alias("__lo"), F.max("pilot_arm").alias("__hi"))
                     .filter(F.col("__lo") == F.col("__hi"))
                     .select("account_id", F.col("__lo").alias("arm")))


def covariate_balance(features: DataFrame, arms: DataFrame, covariates: list[str]) -> DataFrame:
    """Standardised mean difference of each covariate between the arms (sample variances)."""
    long = (features.join(arms, "account_id")
                    .select("arm", F.stack(F.lit(len(covariates)),
                                           *[x for c in covariates
                                             for x in (F.lit(c), F.col(c).cast("double"))])
                            .alias("covariate", "value")))
    t, c = F.col("arm") == TREATMENT, F.col("arm") == CONTROL
    stats = long.groupBy("covariate").agg(
        F.count(F.when(t, F.col("value"))).alias("n_treatment"),
        F.count(F.when(c, F.col("value"))).alias("n_control"),
        F.avg(F.when(t, F.col("value"))).alias("mean_treatment"),
        F.avg(F.when(c, F.col("value"))).alias("mean_control"),
        F.var_samp(F.when(t, F.col("value"))).alias("__var_t"),
        F.var_samp(F.when(c, F.col("value"))).alias("__var_c"))
    denom = F.sqrt((F.col("__var_t") + F.col("__var_c")) / 2.0)
    return stats.select("covariate", "n_treatment", "n_control", "mean_treatment", "mean_control",
                        F.try_divide(F.col("mean_treatment") - F.col("mean_control"),
                                     F.when(denom != 0, denom)).alias("smd"))


def _between(col: Column, start: str, end_exclusive: str) -> Column:
    return (col >= F.lit(start).cast("date")) & (col < F.lit(end_exclusive).cast("date"))


def account_period_outcomes(arms: DataFrame, valid_payments: DataFrame, pre: tuple[str, str],
                            post: tuple[str, str]) -> DataFrame:
    """Per armed account: mean monthly recovery in the pre and post periods (0 when none)."""
    pre_months = F.months_between(F.lit(pre[1]).cast("date"), F.lit(pre[0]).cast("date"))
    post_months = F.months_between(F.lit(post[1]).cast("date"), F.lit(post[0]).cast("date"))
    month = month_start("event_at")
    per = (valid_payments.join(arms.select("account_id"), "account_id", "left_semi")
                         .groupBy("account_id")
                         .agg(F.sum(F.when(_between(month, *pre), F.col("amount"))).alias("__pre"),
                              F.sum(F.when(_between(month, *post), F.col("amount"))).alias("__post")))
    return (arms.join(per, "account_id", "left")
                .select("account_id", "arm",
                        (F.coalesce(F.col("__pre").cast("double"), F.lit(0.0)) / pre_months)
                        .alias("pre_outcome"),
                        (F.coalesce(F.col("__post").cast("double"), F.lit(0.0)) / post_months)
                        .alias("post_outcome")))


def difference_in_differences(outcomes: DataFrame) -> DataFrame:
    """Per arm: accounts, pre and post means and change; plus the DID row."""
    per_arm = (outcomes.groupBy("arm")
                       .agg(F.count(F.lit(1)).alias("accounts"),
                            F.avg("pre_outcome").alias("pre_mean"),
                            F.avg("post_outcome").alias("post_mean"))
                       .withColumn("change", F.col("post_mean") - F.col("pre_mean")))
    t, c = F.col("arm") == TREATMENT, F.col("arm") == CONTROL
    did = per_arm.agg(
        F.lit("DID").alias("arm"), F.lit(None).cast("bigint").alias("accounts"),
        (F.max(F.when(t, F.col("pre_mean"))) - F.max(F.when(c, F.col("pre_mean")))).alias("pre_mean"),
        F.lit(None).cast("double").alias("post_mean"),
        (F.max(F.when(t, F.col("change"))) - F.max(F.when(c, F.col("change")))).alias("change"))
    return per_arm.unionByName(did)


def matched_controls(spine: DataFrame, arms: DataFrame, dpd_edges: list[int],
                     outstanding_edges: list[float]) -> DataFrame:
    """Coarsened exact matching on risk segment, loan type, DPD band and outstanding band.

    Strata with both arms are kept; treated accounts weigh 1 and controls weigh
    (treated / controls in the stratum) x (matched controls / matched treated), so weighted
    controls mirror the treated mix. Unmatched accounts stay with weight 0.
    """
    def band(col: str, edges: list) -> Column:
        expr = F.lit(len(edges))
        for i in reversed(range(len(edges))):
            expr = F.when(F.col(col) < F.lit(edges[i]), F.lit(i)).otherwise(expr)
        return F.when(F.col(col).isNull(), F.lit(-1)).otherwise(expr)
    units = (spine.join(arms, "account_id")
                  .select("account_id", "arm",
                          F.concat_ws("|", F.coalesce("risk_segment", F.lit("~")),
                                      F.coalesce("loan_type", F.lit("~")),
                                      band("dpd", dpd_edges).cast("string"),
                                      band("outstanding_amount", outstanding_edges).cast("string"))
                          .alias("stratum")))
    t, c = F.col("arm") == TREATMENT, F.col("arm") == CONTROL
    both = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    # Matched totals are window sums over the strata table (one row per stratum).
    everything = Window.partitionBy()
    strata = (units.groupBy("stratum")
                   .agg(F.count_if(t).alias("n_t"), F.count_if(c).alias("n_c"))
                   .withColumn("__mt", F.sum(F.when(both, F.col("n_t"))).over(everything))
                   .withColumn("__mc", F.sum(F.when(both, F.col("n_c"))).over(everything)))
    out = units.join(strata, "stratum").withColumn("matched", both)
    weight = (F.when(~F.col("matched"), F.lit(0.0))
               .when(t, F.lit(1.0))
               .otherwise((F.col("n_t") / F.col("n_c")) * (F.col("__mc") / F.col("__mt"))))
    return out.select("account_id", "arm", "stratum", "n_t", "n_c", "matched",
                      weight.cast("double").alias("weight"))


def weighted_did(outcomes: DataFrame, matches: DataFrame) -> DataFrame:
    """Difference-in-differences over matched accounts with the matching weights."""
    j = outcomes.join(matches.filter("matched").select("account_id", "weight"), "account_id")
    per_arm = j.groupBy("arm").agg(
        (F.sum(F.col("pre_outcome") * F.col("weight")) / F.sum("weight")).alias("pre_mean"),
        (F.sum(F.col("post_outcome") * F.col("weight")) / F.sum("weight")).alias("post_mean"))
    t, c = F.col("arm") == TREATMENT, F.col("arm") == CONTROL
    return per_arm.agg(
        ((F.max(F.when(t, F.col("post_mean"))) - F.max(F.when(t, F.col("pre_mean"))))
         - (F.max(F.when(c, F.col("post_mean"))) - F.max(F.when(c, F.col("pre_mean")))))
        .alias("matched_did"))


def pre_trend(valid_payments: DataFrame, arms: DataFrame, months: list[str]) -> DataFrame:
    """Difference between the arms' slopes of monthly recovery per account before the cutoff."""
    month = month_start("event_at")
    sizes = arms.groupBy("arm").agg(F.count(F.lit(1)).alias("__n"))
    in_pre = month.isin([F.lit(m).cast("date") for m in months])
    per = (valid_payments.join(arms, "account_id").filter(in_pre)
                         .groupBy("arm", month.alias("month")).agg(F.sum("amount").alias("__rec")))
    spine = (arms.select("arm").distinct()
                 .withColumn("month", F.explode(F.array(*[F.lit(m).cast("date") for m in months]))))
    series = (spine.join(per, ["arm", "month"], "left").join(sizes, "arm")
                   .select("arm", F.months_between("month", F.lit(months[0]).cast("date")).alias("x"),
                           (F.coalesce(F.col("__rec").cast("double"), F.lit(0.0)) / F.col("__n"))
                           .alias("y")))
    slopes = series.groupBy("arm").agg(F.regr_slope("y", "x").alias("slope"))
    t, c = F.col("arm") == TREATMENT, F.col("arm") == CONTROL
    return slopes.agg((F.max(F.when(t, F.col("slope"))) - F.max(F.when(c, F.col("slope"))))
                      .alias("pre_trend_slope_gap"))


def pilot_decision(balance: DataFrame, did: DataFrame, matched: DataFrame, matched_effect: DataFrame,
                   trend: DataFrame, max_abs_smd: float, max_trend_gap_share: float) -> DataFrame:
    """Decision table: each check with its value, threshold and pass flag, then the decision."""
    bal = balance.agg(F.max(F.abs("smd")).alias("v")).select(
        F.lit("max_abs_smd").alias("check"), "v", F.lit(max_abs_smd).alias("threshold"),
        (F.col("v") <= F.lit(max_abs_smd)).alias("passed"))
    cov = matched.agg((F.count_if("matched") / F.count(F.lit(1))).alias("v")).select(
        F.lit("matched_share").alias("check"), "v", F.lit(0.5).alias("threshold"),
        (F.col("v") >= 0.5).alias("passed"))
    est = did.filter("arm = 'DID'").select(
        F.lit("did_per_account_month").alias("check"), F.col("change").alias("v"),
        F.lit(0.0).alias("threshold"), (F.col("change") > 0).alias("passed"))
    ctl = did.filter(f"arm = '{CONTROL}'").select(F.abs("pre_mean").alias("__base"))
    trend_base = (trend.unionByName(ctl, allowMissingColumns=True)
                       .agg(F.max("pre_trend_slope_gap").alias("pre_trend_slope_gap"),
                            F.max("__base").alias("__base")))
    trend_row = (trend_base
                      .select(F.lit("pre_trend_slope_gap").alias("check"),
                              F.col("pre_trend_slope_gap").alias("v"),
                              (F.col("__base") * max_trend_gap_share).alias("threshold"),
                              (F.abs("pre_trend_slope_gap")
                               <= F.col("__base") * max_trend_gap_share).alias("passed")))
    meff = matched_effect.select(F.lit("matched_did").alias("check"), F.col("matched_did").alias("v"),
                                 F.lit(0.0).alias("threshold"), (F.col("matched_did") > 0).alias("passed"))
    checks = bal.unionByName(cov).unionByName(est).unionByName(meff).unionByName(trend_row)
    decision = checks.agg(F.lit("decision").alias("check"),
                         F.lit(None).cast("double").alias("v"),
                         F.lit(None).cast("double").alias("threshold"),
                         F.bool_and(F.coalesce("passed", F.lit(False))).alias("passed"))
    return checks.unionByName(decision).withColumnRenamed("v", "value")


DPD_BANDS = ((30, "0-30"), (60, "31-60"), (90, "61-90"))     # last day and name; later ones are 90+


def pilot_assignment(spine: DataFrame, accounts: DataFrame, valid_payments: DataFrame, seed: int,
                     closed: tuple[str, ...] = ("PAID", "CLOSED", "WRITEOFF")) -> DataFrame:
    """Treatment or control for every open account, at random within strata of borrowers.

    All accounts of a borrower share an arm, so nobody is treated in two ways. A borrower's stratum
    is that of the account with the largest outstanding amount, and whether any account paid before.
    In each stratum the arms alternate along a seeded order, from an arm that is drawn too.
    """
    band = F.when(F.col("dpd").isNull(), None)
    for last, name in DPD_BANDS:
        band = band.when(F.col("dpd") <= last, name)
    paid = valid_payments.select("account_id").distinct().withColumn("paid", F.lit(True))
    units = (spine.filter(~F.coalesce(F.col("status").isin(*closed), F.lit(False)))
                  .join(master_borrower(accounts), "account_id", "left").join(paid, "account_id", "left")
                  .select("account_id", F.coalesce("master_borrower_id", "account_id").alias("unit_id"),
                          F.coalesce("paid", F.lit(False)).alias("paid"), "outstanding_amount",
                          F.struct("risk_segment", "loan_type", band.otherwise("90+").alias("dpd_band")).alias("profile")))
    largest = F.struct(F.col("outstanding_amount").isNull(), -F.col("outstanding_amount"), "account_id")
    strata = ["risk_segment", "loan_type", "dpd_band", "paid_before"]
    drawn = shuffled_places(units.groupBy("unit_id").agg(F.min_by("profile", largest).alias("profile"), F.max("paid").alias("paid_before"))
                                 .select("unit_id", "profile.*", "paid_before"), strata, "unit_id", seed)
    coin = F.xxhash64(F.lit(seed), F.to_json(F.struct(*strata)))
    arm = F.when(F.pmod(F.col("place") + F.pmod(coin, F.lit(2)), F.lit(2)) == 0, TREATMENT).otherwise(CONTROL)
    return (units.select("account_id", "unit_id").join(drawn.withColumn("arm", arm), "unit_id")
                 .select("account_id", "unit_id", *strata, "arm"))
