"""Market-basket mining: basket lines, top items, baskets, seeded cap, itemsets and rules.

Every step carries optional group columns (for example ``country``), so one
distributed job mines many countries at once instead of looping over them
on the driver.

Without group columns, FP-growth finds the frequent itemsets.  Per group
they are counted level by level in the vertical (tid-list) layout: the rows
of level k are (group, invoice, itemset) occurrences of frequent k-itemsets;
joining them with the frequent single items of the same basket (items ordered
after the itemset's last one) yields every candidate (k+1)-itemset occurrence
exactly once, and one aggregation counts them.  Work per level is keyed by
basket, so it spreads evenly; counts are exact integers and the support
threshold is compared as basket_count / N >= s.  Each level's result is
checkpointed to the shared folder to keep lineage short.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_positions
from tillroll.operators.warehouse import Warehouse


def basket_lines(wh: Warehouse, country: str | None = "United Kingdom") -> DataFrame:
    """(invoice_no, description) of every fact line of the country's customers.

    Both the country (first-seen) and the description come from the
    dimensions.  ``country=None`` keeps every customer.
    """
    lines = wh.fact_sales_line.select("invoice_no", "customer_key", "product_key")
    if country is not None:
        chosen = wh.dim_customer.where(F.col("country") == F.lit(country)).select("customer_key")
        lines = lines.join(chosen, "customer_key", "left_semi")
    named = lines.join(wh.dim_product.select("product_key", "description"), "product_key")
    return named.select("invoice_no", "description")


def basket_lines_by_country(wh: Warehouse) -> DataFrame:
    """(country, invoice_no, description) for every fact line, country being first-seen."""
    with_country = wh.fact_sales_line.select("invoice_no", "customer_key", "product_key").join(
        wh.dim_customer.select("customer_key", "country"), "customer_key"
    )
    named = with_country.join(wh.dim_product.select("product_key", "description"), "product_key")
    return named.select("country", "invoice_no", "description")


def top_basket_items(
    lines: DataFrame, n: int | None = 50, group_cols: Sequence[str] = ()
) -> DataFrame:
    """The n descriptions with the most lines (ties by description), ranked 1..n per group."""
    groups = list(group_cols)
    counts = lines.groupBy(*groups, "description").agg(F.count(F.lit(1)).alias("lines"))
    order = Window.partitionBy(*groups).orderBy(F.desc("lines"), F.asc_nulls_first("description"))
    # At most one row per (group, description): bounded by the catalogue.
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    if n is not None and n >= 0:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select(*groups, "rank", "description", F.col("lines").cast("bigint"))


def build_baskets(
    lines: DataFrame, top_items: DataFrame | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """One sorted set of (top) item descriptions per non-null invoice."""
    groups = list(group_cols)
    kept = lines.where(F.col("invoice_no").isNotNull())
    if top_items is not None:
        # At most n rows per group: small enough to broadcast.
        kept = kept.join(
            F.broadcast(top_items.select(*groups, "description")), [*groups, "description"], "left_semi"
        )
    return kept.groupBy(*groups, "invoice_no").agg(
        F.array_sort(F.collect_set("description")).alias("items")
    )


def sample_order(invoice_no: Column, seed: int) -> Column:
    """Lower-case hex MD5 of 'seed:invoice_no' (UTF-8)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), invoice_no))


def sample_baskets(
    baskets: DataFrame,
    max_baskets: int | None = 5000,
    seed: int = 42,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep at most max_baskets baskets per group: those with the smallest seeded MD5.

    Ties on the digest fall back to invoice_no; fewer baskets than the cap
    are all kept.  Without groups this is a top-k (each task keeps its own
    k best before one merge).  With groups, see ``_capped_per_group``.
    """
    if max_baskets is None or max_baskets < 0:
        return baskets
    groups = list(group_cols)
    key = sample_order(F.col("invoice_no"), seed)
    if not groups:
        return baskets.orderBy(key, F.col("invoice_no")).limit(int(max_baskets))
    return _capped_per_group(baskets, int(max_baskets), seed, groups)


def _crossing(counts: DataFrame, groups: list[str], bucket: str, need: Column) -> DataFrame:
    """Per group, the bucket where the running count first reaches ``need``, and the count before it."""
    running = Window.partitionBy(*groups).orderBy(bucket)
    # At most 4096 buckets per group: the window is small whatever the data size.
    cum = counts.withColumn("_cum", F.sum("_n").over(running))
    return cum.where((cum["_cum"] - cum["_n"] < need) & (cum["_cum"] >= need)).select(
        *groups, F.col(bucket).alias(f"{bucket}_edge"), (cum["_cum"] - cum["_n"]).alias(f"{bucket}_before")
    )


def _capped_per_group(baskets: DataFrame, cap: int, seed: int, groups: list[str]) -> DataFrame:
    """Exact per-group cap without gathering a group into one task.

    The MD5 order is cut by its leading 3 hex digits, then the next 3:
    running counts over those buckets (at most 4096 rows per group and
    level) find the bucket where the cap falls, everything before it is
    kept outright, and only the rows of the final boundary bucket (about a
    16.7-millionth of a group) are ranked one by one.  Small tables of one
    row per group are broadcast.
    """
    digest = sample_order(F.col("invoice_no"), seed)
    keyed = _checkpoint(
        baskets.withColumn("_h", digest)
        .withColumn("_h1", F.substring("_h", 1, 3))
        .withColumn("_h2", F.substring("_h", 4, 3))
    )
    sizes = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_total"))
    small = sizes.where(F.col("_total") <= cap).select(*groups)
    large = _checkpoint(sizes.where(F.col("_total") > cap).select(*groups))

    big = keyed.join(F.broadcast(large), groups, "left_semi")
    level1 = _crossing(
        big.groupBy(*groups, "_h1").agg(F.count(F.lit(1)).alias("_n")), groups, "_h1", F.lit(cap)
    )
    level1 = _checkpoint(level1)
    inside = big.join(F.broadcast(level1), groups).where(F.col("_h1") == F.col("_h1_edge"))
    need2 = F.lit(cap) - F.col("_h1_before")
    counts2 = inside.groupBy(*groups, "_h2", "_h1_before").agg(F.count(F.lit(1)).alias("_n"))
    level2 = _checkpoint(_crossing(counts2, groups, "_h2", need2).join(
        F.broadcast(level1.select(*groups, "_h1_before")), groups
    ))
    edges = level1.join(level2.drop("_h1_before"), groups)

    with_edges = big.join(F.broadcast(edges), groups)
    clearly_in = with_edges.where(
        (F.col("_h1") < F.col("_h1_edge"))
        | ((F.col("_h1") == F.col("_h1_edge")) & (F.col("_h2") < F.col("_h2_edge")))
    )
    boundary = with_edges.where(
        (F.col("_h1") == F.col("_h1_edge")) & (F.col("_h2") == F.col("_h2_edge"))
    )
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("_h", "invoice_no"))
    last = boundary.withColumn("_rank", rank).where(
        F.col("_rank") <= F.lit(cap) - F.col("_h1_before") - F.col("_h2_before")
    )
    columns = baskets.columns
    kept_small = keyed.join(F.broadcast(small), groups, "left_semi").select(*columns)
    return kept_small.unionByName(clearly_in.select(*columns)).unionByName(last.select(*columns))


def _checkpoint(df: DataFrame) -> DataFrame:
    from tillroll.session import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _pattern_growth(baskets: DataFrame, min_support: float) -> DataFrame:
    """Frequent itemsets of all baskets together, by MLlib's parallel FP-growth."""
    total = baskets.count()
    least = max(1, int(min_support * total) - 1)
    while least <= total and least / total < min_support:
        least += 1
    spark = baskets.sparkSession
    # Half a basket below the least count, so rounding can't move the threshold.
    growth = FPGrowth(
        itemsCol="items",
        minSupport=min(1.0, (least - 0.5) / max(total, 1)),
        numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if least <= total:
        found = _checkpoint(growth.fit(baskets.select("items")).freqItemsets)
    else:
        found = spark.createDataFrame([], "items array<string>, freq bigint")
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / F.lit(float(total or 1))).alias("support"),
        F.lit(total).cast("bigint").alias("n_baskets"),
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: float = 0.02, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Every itemset with basket_count / N >= min_support, N = baskets of its group.

    Columns: group columns, items (sorted), size, basket_count, support, n_baskets.
    """
    groups = list(group_cols)
    if not groups:
        return _pattern_growth(baskets, float(min_support))
    sizes = _checkpoint(baskets.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_baskets")))

    def frequent(counts: DataFrame) -> DataFrame:
        # One row per group on the right: bounded by the number of groups.
        return counts.join(F.broadcast(sizes), groups).where(
            F.col("basket_count") / F.col("n_baskets").cast("double") >= F.lit(float(min_support))
        )

    occurrences = baskets.select(*groups, "invoice_no", F.explode("items").alias("item"))
    singles = frequent(
        occurrences.groupBy(*groups, "item").agg(F.count(F.lit(1)).alias("basket_count"))
    )
    singles = _checkpoint(singles)
    items_of_basket = _checkpoint(
        occurrences.join(singles.select(*groups, "item"), [*groups, "item"], "left_semi")
    )
    levels = [
        singles.select(
            *groups,
            F.array("item").alias("items"),
            F.lit(1).alias("size"),
            "basket_count",
            "n_baskets",
        )
    ]
    tids = items_of_basket.select(
        *groups, "invoice_no", F.array("item").alias("items"), F.col("item").alias("last")
    )
    size = 1
    while True:
        size += 1
        ext = items_of_basket.select(*groups, "invoice_no", F.col("item").alias("_next"))
        candidates = (
            tids.join(ext, [*groups, "invoice_no"])
            .where(F.col("_next") > F.col("last"))
            .select(
                *groups,
                "invoice_no",
                F.concat("items", F.array("_next")).alias("items"),
                F.col("_next").alias("last"),
            )
        )
        counts = candidates.groupBy(*groups, "items").agg(F.count(F.lit(1)).alias("basket_count"))
        found = _checkpoint(frequent(counts))
        if found.isEmpty():
            break
        levels.append(
            found.select(*groups, "items", F.lit(size).alias("size"), "basket_count", "n_baskets")
        )
        tids = _checkpoint(
            candidates.join(found.select(*groups, "items"), [*groups, "items"], "left_semi")
        )
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select(
        *groups,
        "items",
        F.col("size").cast("int"),
        F.col("basket_count").cast("bigint"),
        (F.col("basket_count") / F.col("n_baskets").cast("double")).alias("support"),
        F.col("n_baskets").cast("bigint"),
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float = 0.3, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Every split A -> C of a frequent itemset with confidence >= min_confidence.

    Consequents grow item by item.  Moving an item from A to C never raises
    the confidence, so a split below the threshold isn't grown further, and
    the work follows the number of rules rather than of splits.  Every metric
    comes from the integer counts, so A -> C and C -> A share one lift.
    """
    groups = list(group_cols)
    lookup = itemsets.select(*groups, "items", "basket_count")
    antecedents = lookup.withColumnRenamed("items", "antecedents").withColumnRenamed("basket_count", "a_count")
    consequents = lookup.withColumnRenamed("items", "consequents").withColumnRenamed("basket_count", "c_count")
    kept = itemsets.select(
        *groups,
        "items",
        F.col("basket_count").alias("s_count"),
        "n_baskets",
        F.col("items").alias("antecedents"),
        F.expr("filter(items, x -> false)").alias("consequents"),
        F.lit(-1).alias("_last"),
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        longer = (
            kept.where(F.size("antecedents") >= 2)
            .select(*kept.columns, F.posexplode("items").alias("_at", "_item"))
            .where(F.col("_at") > F.col("_last"))
            .select(
                *groups,
                "items",
                "s_count",
                "n_baskets",
                F.array_except("antecedents", F.array("_item")).alias("antecedents"),
                F.concat("consequents", F.array("_item")).alias("consequents"),
                F.col("_at").alias("_last"),
            )
        )
        confident = longer.join(antecedents, [*groups, "antecedents"]).where(
            F.col("s_count") / F.col("a_count") >= F.lit(float(min_confidence))
        )
        levels.append(_checkpoint(confident))
        kept = levels[-1].drop("a_count")
    with_c = reduce(DataFrame.unionByName, levels).join(consequents, [*groups, "consequents"])
    n = F.col("n_baskets").cast("double")
    s_count, a_count, c_count = (F.col(c).cast("double") for c in ("s_count", "a_count", "c_count"))
    support = s_count / n
    a = a_count / n
    c = c_count / n
    confidence = s_count / a_count
    lift = (s_count * n) / (a_count * c_count)
    leverage = support - a * c
    conviction = F.when(confidence >= 1.0, F.lit(float("inf"))).otherwise((1.0 - c) / (1.0 - confidence))
    denom = F.greatest(support * (1.0 - a), a * (c - support))
    zhang = F.when(denom == 0, F.lit(0.0)).otherwise(leverage / denom)
    return with_c.select(
        *groups,
        "antecedents",
        "consequents",
        support.alias("support"),
        confidence.alias("confidence"),
        lift.alias("lift"),
        a.alias("antecedent_support"),
        c.alias("consequent_support"),
        leverage.alias("leverage"),
        conviction.alias("conviction"),
        zhang.alias("zhangs_metric"),
    )


RULE_COLUMNS = ("antecedents", "consequents", "support", "confidence", "lift")


def rule_order() -> list[Column]:
    return [F.desc("lift"), F.asc("antecedents"), F.asc("consequents")]


def top_rules(rules: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rules by lift descending (then antecedents, consequents), ranked 1..limit."""
    if limit is not None and limit >= 0:
        ordered = rules.orderBy(*rule_order()).limit(int(limit))
        # At most ``limit`` rows: a plain window numbers them.
        ranked = ordered.withColumn(
            "rank", F.row_number().over(Window.orderBy(*rule_order())).cast("int")
        )
    else:
        keyed = rules.withColumn("_neg_lift", -F.col("lift"))
        ranked = with_positions(keyed, ["_neg_lift", "antecedents", "consequents"], "rank")
        ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    return ranked.select("rank", *RULE_COLUMNS)


def rule_counts(sampled: DataFrame, itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """baskets, itemsets, rules, longest itemset and rules with a multi-item consequent."""
    baskets = sampled.count()
    i = itemsets.agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("longest")).first()
    r = rules.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.size("consequents") >= 2).alias("multi")
    ).first()
    return sampled.sparkSession.createDataFrame(
        [(int(baskets), int(i["n"]), int(r["n"]), int(i["longest"] or 0), int(r["multi"] or 0))],
        "baskets bigint, itemsets bigint, rules bigint, longest_itemset int, "
        "multi_item_consequent_rules bigint",
    )


def mine_rules(
    lines: DataFrame,
    top_n: int | None = 50,
    max_baskets: int | None = 5000,
    seed: int = 42,
    min_support: float = 0.02,
    min_confidence: float = 0.3,
    group_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Top items, baskets, seeded cap, itemsets and rules: (sampled, itemsets, rules)."""
    top = top_basket_items(lines, top_n, group_cols) if top_n is not None else None
    baskets = build_baskets(lines, top, group_cols)
    sampled = _checkpoint(sample_baskets(baskets, max_baskets, seed, group_cols))
    itemsets = frequent_itemsets(sampled, min_support, group_cols)
    rules = association_rules(itemsets, min_confidence, group_cols)
    return sampled, itemsets, rules
