"""Rule-based recommendations and basket analysis.

* Baskets: products bought together (`pair_counts`, `related_products`,
  `association_rules`, `frequent_itemsets`) and the basket recommender.
* Browsing: categories a customer viewed, joined to what sells there, minus
  what the customer already bought.
* Similarity: products with similar buyers, customers with similar purchases.

Pairs inside a basket or a buyer's history are produced by
`pairs_within_groups`, which splits a huge basket or a reseller's history over
many tasks; the join of viewers to the products of a category is spread the
same way, since a few categories cover most of the catalog.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.pairs import pairs_within_groups, spread_join
from shoplytics.operators.ranking import top_k_per_group
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.plans.sales import sold_lines
from shoplytics.sources.storage import cut_lineage


def basket_items(purchases: DataFrame) -> DataFrame:
    """Distinct (purchase_id, product_id) of sold lines with both ids known."""
    return (
        sold_lines(purchases)
        .filter(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull())
        .select("purchase_id", "product_id")
        .distinct()
    )


def pair_counts_from_items(items: DataFrame) -> DataFrame:
    """Baskets holding each product pair, from distinct (purchase_id, product_id) rows."""
    pairs = pairs_within_groups(items, "purchase_id", "product_id", left="prod_a", right="prod_b")
    return pairs.groupBy("prod_a", "prod_b").agg(F.count("*").alias("pair_count"))


def pair_counts(purchases: DataFrame) -> DataFrame:
    """Number of baskets holding both products, for every pair prod_a < prod_b."""
    return pair_counts_from_items(basket_items(purchases))


def related_from_pairs(pairs: DataFrame, top_k: int = 5) -> DataFrame:
    """Both directions of each pair, keeping the `top_k` partners of each base product."""
    mirrored = pairs.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("prod_a").alias("base_product"),
                    F.col("prod_b").alias("recommended_product"),
                    F.col("pair_count"),
                ),
                F.struct(
                    F.col("prod_b").alias("base_product"),
                    F.col("prod_a").alias("recommended_product"),
                    F.col("pair_count"),
                ),
            )
        )
    )
    order = [F.col("pair_count").desc(), F.col("recommended_product").asc()]
    ranked = top_k_per_group(mirrored, ["base_product"], order, top_k)
    return ranked.select(
        "base_product", "recommended_product", "pair_count", F.col("rank").cast("int")
    )


def related_products(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """For each product, the `top_k` products most often in the same basket."""
    return related_from_pairs(pair_counts(purchases), top_k)


def owned_products(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) over all lines, returns included."""
    return purchases.select("customer_id", "product_id").distinct()


def unowned_related(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """(customer_id, recommended_product, pair_count) once for each owned product that leads there.

    Products that the customer owns are left out.
    """
    owned = owned_products(purchases)
    related = related_products(purchases, top_k)
    candidates = owned.join(
        related, owned["product_id"] == related["base_product"]
    ).select("customer_id", "recommended_product", "pair_count")
    owned_keys = owned.select(
        F.col("customer_id").alias("_c"), F.col("product_id").alias("_p")
    )
    return candidates.join(
        owned_keys,
        (candidates["customer_id"] == owned_keys["_c"])
        & (candidates["recommended_product"] == owned_keys["_p"]),
        "left_anti",
    )


def basket_recommendations(
    purchases: DataFrame, products: DataFrame, top_k: int = 5
) -> DataFrame:
    """Products related to ones a customer owns, minus those already owned.

    A product reached through several owned products appears once per path.
    """
    fresh = unowned_related(purchases, top_k)
    catalog = products.select(
        F.col("product_id").alias("_pid"), "product_name", "category"
    )
    return fresh.join(catalog, fresh["recommended_product"] == catalog["_pid"], "left").select(
        "customer_id", "recommended_product", "product_name", "category", "pair_count"
    )


def best_unowned_related(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Each product of `unowned_related` once per customer, with its highest pair count."""
    fresh = unowned_related(purchases, top_k)
    return fresh.groupBy("customer_id", "recommended_product").agg(F.max("pair_count").alias("pair_count"))


def basket_recommendations_top(purchases: DataFrame, products: DataFrame, top_k: int = 5) -> DataFrame:
    """Every product that `basket_recommendations` offers a customer once, most often bought together first.

    Name and category come from one catalog row of the product. A customer's list
    is no longer than the catalog, so its ranking fits one task.
    """
    order = Window.partitionBy("customer_id").orderBy(F.desc("pair_count"), "recommended_product")
    ranked = best_unowned_related(purchases, top_k).withColumn("rank", F.row_number().over(order))
    catalog = products.groupBy(F.col("product_id").alias("recommended_product")).agg(
        F.min(F.struct("product_name", "category")).alias("_row")
    )
    return ranked.join(catalog, "recommended_product", "left").select(
        "customer_id", "recommended_product", "_row.product_name", "_row.category", "pair_count", "rank"
    )


def browsed_categories(browsing: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (customer_id, category) over all views of known products."""
    viewed = browsing.select("customer_id", "product_id").distinct()
    cats = products.select("product_id", "category").distinct()
    return viewed.join(cats, "product_id").select("customer_id", "category").distinct()


def category_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines (any quantity) per (category, product_id, product_name)."""
    lines = (
        purchases.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("_lines"))
    )
    return (
        products.select("category", "product_id", "product_name")
        .join(lines, "product_id")
        .groupBy("category", "product_id", "product_name")
        .agg(F.sum("_lines").cast("long").alias("times_bought"))
    )


def bought_pairs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) of lines whose product is in the catalog."""
    known = products.select("product_id").distinct()
    return owned_products(purchases).join(known, "product_id", "left_semi")


def _with_bought_in_category(
    viewed: DataFrame, popular: DataFrame, bought: DataFrame
) -> DataFrame:
    """`viewed` (customer_id, category) rows with `_bought`, the products of that
    category the customer bought (NULL when none), so the join that expands each
    row to the category's products can drop bought ones in the same task."""
    in_category = bought.join(popular.select("product_id", "category").distinct(), "product_id")
    lists = in_category.groupBy("customer_id", "category").agg(
        F.collect_set("product_id").alias("_bought")
    )
    return viewed.join(lists, ["customer_id", "category"], "left")


def _expand_unbought(viewed: DataFrame, popular: DataFrame, bought: DataFrame) -> DataFrame:
    popular = cut_lineage(popular)
    tagged = _with_bought_in_category(viewed, popular, bought)
    joined = spread_join(tagged, popular, ["category"], spread_col="customer_id")
    keep = F.col("_bought").isNull() | ~F.array_contains(F.col("_bought"), F.col("product_id"))
    return joined.filter(keep).select(
        "customer_id", "product_id", "product_name", "category", "times_bought"
    )


def browsing_recommendations(
    browsing: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Every product sold in a category the customer viewed, except ones they bought.

    The output is about viewers × categories × products, so the bought products
    are removed inside the expanding join (each viewed category carries the
    customer's bought products there) instead of by a second join over it.
    """
    browsed = browsed_categories(browsing, products)
    popular = category_popularity(purchases, products)
    return _expand_unbought(browsed, popular, bought_pairs(purchases, products))


def _list_level(length: Column) -> Column:
    """The shortest of the lists of 16, 64, 256, … products that holds `length` of them."""
    return F.greatest(F.lit(0), F.ceil(F.log(4.0, length / F.lit(16.0)))).cast("int")


def browsing_recommendations_top(
    browsing: DataFrame, products: DataFrame, purchases: DataFrame, top_n: int = 10
) -> DataFrame:
    """The `top_n` most bought unowned products per (customer, viewed category)."""
    browsed = browsed_categories(browsing, products)
    popular = category_popularity(purchases, products)
    return top_unbought(browsed, popular, bought_pairs(purchases, products), top_n)


def top_unbought(browsed: DataFrame, popular: DataFrame, bought: DataFrame, top_n: int) -> DataFrame:
    """The `top_n` products with the highest `times_bought` per (customer, category) that aren't in `bought`.

    Never forms the full viewer × product join. A customer who bought m of a
    category's listed products finds the answer among its first top_n + m. So
    each category's most bought products are kept as lists of 16, 64, 256, …,
    and a (customer, category) is joined to the one list that is long enough,
    where the bought products are passed over.
    """
    popular = cut_lineage(popular.filter(F.col("category").isNotNull()))
    order = [
        F.col("times_bought").desc(),
        F.col("product_id").asc(),
        F.col("product_name").asc_nulls_first(),
    ]
    browsed = browsed.filter(F.col("category").isNotNull())
    # A product listed under several names takes several places of its category's list.
    names = popular.groupBy("product_id", "category").agg(F.count("*").alias("_names"))
    removed = (
        bought.join(names, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.collect_set("product_id").alias("_bought"), F.sum("_names").alias("_m"))
    )
    need = cut_lineage(
        browsed.join(removed, ["customer_id", "category"], "left").select(
            "customer_id",
            "category",
            F.coalesce("_bought", F.array().cast("array<bigint>")).alias("_bought"),
            _list_level(F.lit(top_n) + F.coalesce("_m", F.lit(0))).alias("_level"),
        )
    )
    longest = need.agg(F.max("_level")).first()[0] or 0
    position = F.row_number().over(Window.partitionBy("category").orderBy(*order))
    listed = (
        popular.withColumn("_pos", position)
        .filter(F.col("_pos") <= 16 * 4**longest)
        .withColumn("_first", _list_level(F.col("_pos")))
        .withColumn("_level", F.explode(F.sequence(F.col("_first"), F.lit(longest))))
        .groupBy("category", "_level")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("_pos", "product_id", "product_name", "times_bought"))
            ).alias("_list")
        )
    )
    found = spread_join(need, listed, ["category", "_level"], spread_col="customer_id")
    unbought = F.filter("_list", lambda p: ~F.array_contains("_bought", p["product_id"]))
    return found.select(
        "customer_id", "category", F.posexplode(F.slice(unbought, 1, top_n)).alias("_at", "_product")
    ).select(
        "customer_id",
        "_product.product_id",
        "_product.product_name",
        "category",
        "_product.times_bought",
        (F.col("_at") + 1).cast("int").alias("rank"),
    )


def new_category_recommendations(
    browsing: DataFrame, products: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Products sold in categories a customer viewed but never bought from, minus bought ones."""
    browsed = browsed_categories(browsing, products)
    bought_cats = (
        purchases.select("customer_id", "product_id")
        .distinct()
        .join(products.select("product_id", "category").distinct(), "product_id")
        .select(F.col("customer_id").alias("_c"), F.col("category").alias("_k"))
        .distinct()
    )
    fresh_cats = browsed.join(
        bought_cats,
        (browsed["customer_id"] == bought_cats["_c"]) & (browsed["category"] == bought_cats["_k"]),
        "left_anti",
    )
    popular = category_popularity(purchases, products)
    return _expand_unbought(fresh_cats, popular, bought_pairs(purchases, products))


def association_rules(purchases: DataFrame, min_count: int = 10) -> DataFrame:
    """Rules X → Y with support, confidence and lift for pairs in at least `min_count` baskets."""
    items = cut_lineage(basket_items(purchases))
    baskets = items.select("purchase_id").distinct().count()
    singles = items.groupBy("product_id").agg(F.count("*").alias("_n"))
    frequent = pair_counts_from_items(items).filter(F.col("pair_count") >= min_count)
    directed = frequent.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("prod_a").alias("antecedent"),
                    F.col("prod_b").alias("consequent"),
                    F.col("pair_count"),
                ),
                F.struct(
                    F.col("prod_b").alias("antecedent"),
                    F.col("prod_a").alias("consequent"),
                    F.col("pair_count"),
                ),
            )
        )
    )
    n_x = singles.select(F.col("product_id").alias("antecedent"), F.col("_n").alias("_nx"))
    n_y = singles.select(F.col("product_id").alias("consequent"), F.col("_n").alias("_ny"))
    b = F.lit(float(baskets))
    rules = directed.join(n_x, "antecedent").join(n_y, "consequent")
    confidence = F.col("pair_count") / F.col("_nx")
    return rules.select(
        "antecedent",
        "consequent",
        "pair_count",
        (F.col("pair_count") / b).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_ny") / b)).alias("lift"),
    )


def frequent_itemsets(purchases: DataFrame, min_count: int = 20) -> DataFrame:
    """All product sets contained in at least `min_count` baskets, found one size after another.

    A set can only be frequent if it still is without either of its last two products. So
    in each basket the frequent sets of one size that differ in their last product alone
    are paired to those of the next size, and no task holds more than its share of the baskets.
    """
    sets = basket_items(purchases).select("purchase_id", F.array("product_id").alias("items"))
    found = None
    while True:
        counts = sets.groupBy("items").agg(F.count("*").alias("basket_count"))
        frequent = cut_lineage(counts.filter(F.col("basket_count") >= min_count), "frequent-sets")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found.select("items", F.size("items").alias("size"), "basket_count")
        start = F.struct("purchase_id", F.slice("items", 1, F.size("items") - 1).alias("items"))
        ends = sets.join(frequent, "items", "left_semi").select(
            start.alias("_start"), F.element_at("items", -1).alias("product_id")
        )
        pairs = pairs_within_groups(ends, "_start", "product_id", left="_a", right="_b")
        sets = pairs.select("_start.purchase_id", F.concat("_start.items", F.array("_a", "_b")).alias("items"))


def buyer_items(purchases: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) of sold lines with both ids known."""
    return (
        sold_lines(purchases)
        .filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )


#: Buyers of a large part of the catalog, such as resellers, whose pairs are never formed: at most
#: this many, each with at least so many products.
LARGE_BUYERS, LARGE_BUYER_PRODUCTS = 8, 1000


def product_similarity(
    purchases: DataFrame, top_k: int = 10, large_products: int = LARGE_BUYER_PRODUCTS
) -> DataFrame:
    """Each product's `top_k` neighbours by cosine similarity of their buyer sets.

    The pairs of a buyer's products grow with the square of their number. So the few
    largest buyers, with `large_products` or more, are kept as a set of bits on each
    product and counted where two products meet through another buyer. Two products
    that only large buyers share are compared by their bits (`_shared_by_large`).
    """
    items = cut_lineage(buyer_items(purchases), "buyer-items")
    sizes = items.groupBy("customer_id").agg(F.count("*").alias("_n")).filter(F.col("_n") >= large_products)
    large = [r[0] for r in sizes.orderBy(F.desc("_n"), "customer_id").limit(LARGE_BUYERS).collect()]
    bits = [F.when(F.col("customer_id") == buyer, 1 << i) for i, buyer in enumerate(large)]
    items = items.withColumn("_bit", F.coalesce(*bits, F.lit(0)))
    products = cut_lineage(
        items.groupBy("product_id").agg(F.count("*").alias("_buyers"), F.bit_or("_bit").alias("_large")),
        "product-buyers",
    )
    extra = ("_buyers", "_large")
    others = items.filter(F.col("_bit") == 0).select("customer_id", "product_id").join(products, "product_id")
    pairs = pairs_within_groups(others, "customer_id", "product_id", left="pa", right="pb", extra_cols=extra)
    met = pairs.groupBy("pa", "pb", *[f"{c}_{side}" for c in extra for side in "ab"]).agg(F.count("*").alias("_n"))
    common = F.col("_n") + F.bit_count(F.col("_large_a").bitwiseAND(F.col("_large_b")))
    scored = met.withColumn("common", common).withColumn("similarity", _cosine("_buyers_a", "_buyers_b"))
    both = scored.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.col(a).alias("product_id"), F.col(b).alias("neighbour_id"), "common", "similarity")
                    for a, b in (("pa", "pb"), ("pb", "pa"))
                ]
            )
        )
    )
    order = [F.col("similarity").desc(), F.col("common").desc(), F.col("neighbour_id").asc()]
    if large:
        # A pair may come from both sides, from large buyers alone with too low a count: twice
        # as many places hold every neighbour that ranks among the first `top_k`.
        found = top_k_per_group(both.unionByName(_shared_by_large(products, top_k)), ["product_id"], order, 2 * top_k)
        both = found.groupBy("product_id", "neighbour_id").agg(
            F.max("common").alias("common"), F.max("similarity").alias("similarity")
        )
    ranked = top_k_per_group(both, ["product_id"], order, top_k)
    return ranked.select(
        "product_id", "neighbour_id", "common", "similarity", F.col("rank").cast("int")
    )


def _cosine(left: str, right: str) -> Column:
    return F.col("common") / F.sqrt(F.col(left).cast("double") * F.col(right))


def _shared_by_large(products: DataFrame, top_k: int) -> DataFrame:
    """Each product's best neighbours when only the large buyers in `_large` count.

    Products with the same bits have the same neighbours, and of those that share
    equally many large buyers with them the ones with the fewest buyers are nearest. So
    the lists are made once for each set of bits, one place longer for the product itself.
    """
    fewest = [F.col("_buyers").asc(), F.col("product_id").asc()]
    sets = products.filter(F.col("_large") > 0)
    # At most top_k + 1 rows for each of the 255 sets of bits.
    first = cut_lineage(top_k_per_group(sets, ["_large"], fewest, top_k + 1).drop("rank"), "large-buyers")
    bits = first.select(F.col("_large").alias("_set")).distinct()
    shared = F.bit_count(F.col("_set").bitwiseAND(F.col("_large"))).cast("long")
    near = first.crossJoin(F.broadcast(bits)).withColumn("common", shared).filter(F.col("common") > 0)
    near = top_k_per_group(near, ["_set", "common"], fewest, top_k + 1).select(
        F.col("_set").alias("_large"), F.col("product_id").alias("neighbour_id"), F.col("_buyers").alias("_others"), "common"
    )
    return (
        sets.join(F.broadcast(near), "_large")
        .filter(F.col("product_id") != F.col("neighbour_id"))
        .select("product_id", "neighbour_id", "common", _cosine("_buyers", "_others").alias("similarity"))
    )


#: Products of the largest set that is compared by pairs of its products.
LARGEST_PAIRED_SET = 64


def similar_customers(
    purchases: DataFrame, threshold: float = 0.5, min_products: int = 3
) -> DataFrame:
    """Pairs of customers whose bought-product sets have Jaccard similarity >= `threshold`.

    Exact all-pairs search with prefix filtering: each customer's products are
    ordered rarest first, and two sets with Jaccard >= t share at least ceil(t·|P|)
    products, the first k of them among the first |P| - ceil(t·|P|) + k of each. Only
    customers who share two such products become candidates, as a popular product alone
    would bring together a large part of all customers; large sets have too many pairs
    of products and are compared by one. A shared product's places in both orders bound
    how many products the two can share; pairs that can't reach t are dropped at once,
    and survivors get their exact Jaccard.
    """
    items = cut_lineage(buyer_items(purchases))
    sizes = items.groupBy("customer_id").agg(F.count("*").alias("_size"))
    sizes = sizes.filter(F.col("_size") >= min_products)
    members = items.join(sizes, "customer_id")
    rarity = members.groupBy("product_id").agg(F.count("*").alias("_df"))
    ordered = members.join(rarity, "product_id")
    least = F.ceil(F.col("_size") * F.lit(threshold))
    in_order = F.array_sort(F.collect_list(F.struct("_df", "product_id")))["product_id"]
    first = ordered.groupBy("customer_id", "_size").agg(in_order.alias("_products"))
    first = first.withColumn("_products", F.slice("_products", 1, (F.col("_size") - least + 2).cast("int")))
    places = F.posexplode("_products").alias("_at", "product_id")
    # Sets that may share only one product are compared by one, too.
    largest = LARGEST_PAIRED_SET if math.ceil(min_products * threshold) >= 2 else 0
    alone = first.filter(F.col("_size") > largest * threshold).select("customer_id", "_size", places)
    alone = alone.filter(F.col("_at") <= F.col("_size") - least)
    paired = first.filter(F.col("_size") <= largest).select("customer_id", "_size", places, "_products")
    paired = paired.filter("_at > 0").withColumn("_other", F.explode(F.slice("_products", 1, F.col("_at"))))
    prefixes = alone.withColumn("_other", F.lit(None).cast("long")).unionByName(paired.drop("_products")).select(
        # Equal hashes of different products only add a candidate.
        F.xxhash64("product_id", "_other").alias("_shared"), "customer_id", "_size", (F.col("_at") + 1).alias("_rank")
    )
    cand = pairs_within_groups(
        prefixes,
        "_shared",
        "customer_id",
        left="customer_a",
        right="customer_b",
        extra_cols=("_size", "_rank"),
    )
    before = F.least("_rank_a", "_rank_b")
    after = F.least(F.col("_size_a") - F.col("_rank_a"), F.col("_size_b") - F.col("_rank_b"))
    shared = before + after
    reachable = shared / (F.col("_size_a") + F.col("_size_b") - shared)
    cand = (
        cand.filter(reachable >= threshold)
        .select("customer_a", "customer_b")
        .distinct()
    )
    sets = members.groupBy("customer_id").agg(F.collect_set("product_id").alias("_set"))
    sa = sets.select(F.col("customer_id").alias("customer_a"), F.col("_set").alias("_sa"))
    sb = sets.select(F.col("customer_id").alias("customer_b"), F.col("_set").alias("_sb"))
    scored = cand.join(sa, "customer_a").join(sb, "customer_b")
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    result = scored.select(
        "customer_a", "customer_b", (inter / union).cast("double").alias("jaccard")
    )
    return result.filter(F.col("jaccard") >= threshold)


_BASKETS = f"""WITH {CLEAN_TABLES_SQL},
items AS (
  SELECT DISTINCT purchase_id, product_id FROM clean_purchases
  WHERE quantity > 0 AND purchase_id IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
  SELECT a.product_id AS prod_a, b.product_id AS prod_b, count(*) AS pair_count
  FROM items a JOIN items b ON a.purchase_id = b.purchase_id AND a.product_id < b.product_id
  GROUP BY 1, 2
)"""

PAIR_COUNTS_SQL = f"{_BASKETS} SELECT * FROM pairs"

_RELATED = f"""{_BASKETS},
mirrored AS (
  SELECT prod_a AS base_product, prod_b AS recommended_product, pair_count FROM pairs
  UNION ALL
  SELECT prod_b, prod_a, pair_count FROM pairs
),
related AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY base_product
        ORDER BY pair_count DESC, recommended_product ASC) AS INTEGER) AS rank
    FROM mirrored) WHERE rank <= 5
)"""

RELATED_PRODUCTS_SQL = f"{_RELATED} SELECT * FROM related"

OWNED_PRODUCTS_SQL = f"""WITH {CLEAN_TABLES_SQL}
SELECT DISTINCT customer_id, product_id FROM clean_purchases"""

BASKET_RECOMMENDATIONS_SQL = f"""{_RELATED},
owned AS (SELECT DISTINCT customer_id, product_id FROM clean_purchases),
cand AS (
  SELECT o.customer_id, r.recommended_product, r.pair_count
  FROM owned o JOIN related r ON o.product_id = r.base_product
),
fresh AS (
  SELECT * FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM owned o WHERE o.customer_id = c.customer_id AND o.product_id = c.recommended_product)
)
SELECT f.customer_id, f.recommended_product, p.product_name, p.category, f.pair_count
FROM fresh f LEFT JOIN clean_products p ON f.recommended_product = p.product_id"""

_BROWSE = f"""WITH {CLEAN_TABLES_SQL},
browsed AS (
  SELECT DISTINCT b.customer_id, p.category
  FROM clean_browsing b JOIN clean_products p ON b.product_id = p.product_id
),
popular AS (
  SELECT p.category, p.product_id, p.product_name, count(*) AS times_bought
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
  GROUP BY 1, 2, 3
),
bought AS (
  SELECT DISTINCT l.customer_id, l.product_id FROM clean_purchases l
  WHERE l.product_id IN (SELECT product_id FROM clean_products)
),
recs AS (
  SELECT b.customer_id, p.product_id, p.product_name, p.category, p.times_bought
  FROM browsed b JOIN popular p ON b.category = p.category
  WHERE NOT EXISTS (SELECT 1 FROM bought x
                    WHERE x.customer_id = b.customer_id AND x.product_id = p.product_id)
)"""

BROWSED_CATEGORIES_SQL = f"{_BROWSE} SELECT * FROM browsed"
CATEGORY_POPULARITY_SQL = f"{_BROWSE} SELECT * FROM popular"
BROWSING_RECOMMENDATIONS_SQL = f"{_BROWSE} SELECT * FROM recs"
BROWSING_RECOMMENDATIONS_TOP_SQL = f"""{_BROWSE}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, category
      ORDER BY times_bought DESC, product_id ASC, product_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM recs) WHERE rank <= 10"""

NEW_CATEGORY_RECOMMENDATIONS_SQL = f"""{_BROWSE},
bought_cats AS (
  SELECT DISTINCT l.customer_id, p.category
  FROM clean_purchases l JOIN clean_products p ON l.product_id = p.product_id
),
fresh_cats AS (
  SELECT * FROM browsed b WHERE NOT EXISTS (
    SELECT 1 FROM bought_cats x WHERE x.customer_id = b.customer_id AND x.category = b.category)
)
SELECT b.customer_id, p.product_id, p.product_name, p.category, p.times_bought
FROM fresh_cats b JOIN popular p ON b.category = p.category
WHERE NOT EXISTS (SELECT 1 FROM bought x
                  WHERE x.customer_id = b.customer_id AND x.product_id = p.product_id)"""

ASSOCIATION_RULES_SQL = f"""{_BASKETS},
n AS (SELECT count(DISTINCT purchase_id) AS b FROM items),
single AS (SELECT product_id, count(*) AS c FROM items GROUP BY product_id),
directed AS (
  SELECT prod_a AS antecedent, prod_b AS consequent, pair_count FROM pairs WHERE pair_count >= 10
  UNION ALL
  SELECT prod_b, prod_a, pair_count FROM pairs WHERE pair_count >= 10
)
SELECT d.antecedent, d.consequent, d.pair_count,
       CAST(d.pair_count AS DOUBLE) / n.b AS support,
       CAST(d.pair_count AS DOUBLE) / sx.c AS confidence,
       (CAST(d.pair_count AS DOUBLE) / sx.c) / (CAST(sy.c AS DOUBLE) / n.b) AS lift
FROM directed d JOIN single sx ON sx.product_id = d.antecedent
JOIN single sy ON sy.product_id = d.consequent, n"""

PRODUCT_SIMILARITY_SQL = f"""WITH {CLEAN_TABLES_SQL},
items AS (
  SELECT DISTINCT customer_id, product_id FROM clean_purchases
  WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS b FROM items GROUP BY product_id),
common AS (
  SELECT a.product_id AS pa, b.product_id AS pb, count(*) AS common
  FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY 1, 2
),
scored AS (
  SELECT c.pa AS product_id, c.pb AS neighbour_id, c.common,
         c.common / sqrt(CAST(x.b AS DOUBLE) * y.b) AS similarity
  FROM common c JOIN buyers x ON x.product_id = c.pa JOIN buyers y ON y.product_id = c.pb
)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id
      ORDER BY similarity DESC, common DESC, neighbour_id ASC) AS INTEGER) AS rank
  FROM scored) WHERE rank <= 10"""

BASKET_RECOMMENDATIONS_TOP_PAIRS_SQL = f"""
SELECT customer_id, recommended_product, max(pair_count) AS pair_count,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY max(pair_count) DESC, recommended_product)
            AS INTEGER) AS rank
FROM ({BASKET_RECOMMENDATIONS_SQL}) GROUP BY customer_id, recommended_product"""
