"""Mine association rules of the form `tokens => verdict` and match them using an inverted index."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
)
from pyspark.sql.types import StructType

from deedbook.operators.joins import lookup_join
from deedbook.operators.reshape import create_empty_df, union_by_name
from deedbook.runtime.workspace import ScratchSpace, materialize

RULE_SCHEMA = "tokens ARRAY<STRING>, verdict STRING, confidence DOUBLE, support DOUBLE"

# Prefix of the item that encodes an example's verdict. Tokens must not start with it or contain a space.
_VERDICT_PREFIX = "=>"
_RULE_COUNTS_SCHEMA = (
    "example STRING, tokens ARRAY<STRING>, verdict STRING, confidence DOUBLE, hits LONG"
)


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_examples: int = 20,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine rules from `examples` (a unique `example` key, distinct `tokens` and a `verdict`) with FP-growth.

    A rule has up to `max_tokens` tokens, ordered rarest first. It must hold for at least `min_examples` examples
    and meet both `min_support` and `min_confidence`. It is pruned if a proper subset of its tokens predicts
    the same verdict with at least the same confidence. Empty input produces no rules.

    Examples are never truncated. FP-growth would enumerate all 2 ** n subsets of a template with n frequent
    tokens, so itemsets from examples with more than `max_tokens` frequent tokens are counted level-wise
    instead. This yields the same rules and stops once adding a token no longer changes the counts.
    """
    with ScratchSpace(examples.sparkSession, "rules") as scratch:
        examples = scratch.store(examples.select("example", "tokens", "verdict"))
        num_examples = examples.count()
        min_count = max(min_examples, math.ceil(min_support * num_examples), 1)
        frequent_tokens = scratch.store(_find_frequent_tokens(examples, min_count))
        if frequent_tokens.isEmpty():
            return create_empty_df(
                examples.sparkSession, StructType.fromDDL(RULE_SCHEMA)
            )

        baskets = scratch.store(_filter_and_sort_tokens(examples, frequent_tokens))
        is_long = size("tokens") > max_tokens
        rules = scratch.store(
            _filter_and_sort_tokens(
                _run_fp_growth(baskets.where(~is_long), min_count, min_confidence),
                frequent_tokens,
            )
        )
        if not baskets.where(is_long).isEmpty():
            basket_counts = scratch.store(
                baskets.groupBy("tokens", "verdict").agg(count("*").alias("examples"))
            )
            undercounted = join_matching_rules(
                basket_counts.where(is_long),
                rules.withColumn("support", lit(0.0)),
                scratch,
            )
            rules = rules.join(
                undercounted.select("rule.tokens").distinct(), "tokens", "anti"
            ).unionByName(
                _mine_rules_levelwise(
                    basket_counts.withColumn("is_long", is_long),
                    min_count,
                    max_tokens,
                    scratch,
                )
            )
        rules = scratch.store(
            rules.where(col("confidence") >= min_confidence).select(
                "tokens",
                "verdict",
                "confidence",
                (col("hits") / num_examples).alias("support"),
            )
        )
        redundant_rules = join_matching_rules(rules, rules, scratch).where(
            "size(rule.tokens) < size(tokens) AND rule.verdict = verdict AND rule.confidence >= confidence"
        )
        return materialize(
            rules.join(redundant_rules, ["tokens", "verdict"], "anti"), "rules"
        )


def join_matching_rules(
    df: DataFrame, rules: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`.

    The inverted index keys each rule by its first (rarest) token only, which limits fan-out and avoids duplicates.
    """
    inverted_index = scratch.store(
        rules.selectExpr(
            "tokens[0] AS _token",
            "array_join(tokens, ' ') AS _tokens",
            "verdict AS _verdict",
            "confidence AS _confidence",
            "support AS _support",
        )
    )
    rule_expr = "struct(_confidence AS confidence, _support AS support, _verdict AS verdict, split(_tokens, ' ') AS tokens)"
    return (
        lookup_join(
            df.withColumn("_token", explode("tokens")), inverted_index, ["_token"]
        )
        .select(*df.columns, expr(rule_expr).alias("rule"))
        .where("size(array_except(rule.tokens, tokens)) = 0")
    )


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> DataFrame:
    """Return each `token` that occurs in at least `min_count` examples, with its example count as `holders`."""
    tokens = examples.select(explode("tokens").alias("token"))
    return (
        tokens.groupBy("token")
        .agg(count("*").alias("holders"))
        .where(col("holders") >= min_count)
    )


def _filter_and_sort_tokens(df: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Keep only the frequent `tokens` of each row (keyed by `example`), rarest first. Rows with none are dropped."""
    return (
        lookup_join(
            df.withColumn("token", explode("tokens")).drop("tokens"),
            frequent_tokens,
            ["token"],
        )
        .groupBy(*(name for name in df.columns if name != "tokens"))
        .agg(expr("sort_array(collect_list(struct(holders, token))).token AS tokens"))
        .drop("example")
    )


def _run_fp_growth(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine rules from these baskets only, returning each with its `confidence` and support count (`hits`)."""
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return create_empty_df(
            baskets.sparkSession, StructType.fromDDL(_RULE_COUNTS_SCHEMA)
        )
    items = baskets.select(
        array_append("tokens", concat(lit(_VERDICT_PREFIX), "verdict")).alias("items")
    )
    # Spark rounds the support threshold up to a whole count, so subtracting 0.5 guards against floating-point error.
    model = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets, minConfidence=min_confidence
    ).fit(items)
    return model.associationRules.where(
        col("consequent")[0].startswith(_VERDICT_PREFIX)
    ).selectExpr(
        "array_join(antecedent, ' ') AS example",
        "antecedent AS tokens",
        f"substr(consequent[0], {len(_VERDICT_PREFIX) + 1}) AS verdict",
        "confidence",
        f"bigint(rint(support * {num_baskets})) AS hits",
    )


def _mine_rules_levelwise(
    baskets: DataFrame, min_count: int, max_tokens: int, scratch: ScratchSpace
) -> DataFrame:
    """Mine rules whose tokens occur in an `is_long` basket, counting support over the `examples` of all baskets.

    Each projection is a prefix itemset (`chosen`) and the basket's remaining tokens (`rest`). An itemset is not
    extended once it is infrequent, has 100% confidence, or matches as many examples as its parent, because all
    of its extensions would be pruned.
    """
    projections = baskets.selectExpr(
        "string(NULL) AS chosen",
        "tokens AS rest",
        "verdict",
        "bigint(NULL) AS before",
        "examples",
        "is_long",
    )
    itemset_window = Window.partitionBy("chosen")
    level_results = []
    agg_exprs = F.sum("examples").alias("examples"), F.max("is_long").alias("is_long")
    while True:
        candidates = projections.select("*", posexplode("rest").alias("place", "token"))
        candidates = candidates.withColumn("chosen", concat_ws(" ", "chosen", "token"))
        itemset_counts = scratch.store(
            candidates.groupBy("chosen", "verdict", "before")
            .agg(*agg_exprs)
            .withColumns(
                {
                    "holders": F.sum("examples").over(itemset_window),
                    "is_long": F.max("is_long").over(itemset_window),
                }
            )
            .where(f"is_long AND examples >= {min_count} AND NOT holders <=> before")
        )
        level_results.append(itemset_counts)
        extendable_itemsets = (
            itemset_counts.where("examples < holders")
            .select("chosen", "holders")
            .distinct()
        )
        if len(level_results) == max_tokens or extendable_itemsets.isEmpty():
            return union_by_name(level_results).selectExpr(
                "split(chosen, ' ') AS tokens",
                "verdict",
                "examples / holders AS confidence",
                "examples AS hits",
            )
        projections = scratch.store(
            lookup_join(candidates, scratch.store(extendable_itemsets), ["chosen"])
            .withColumns(
                {
                    "rest": expr("slice(rest, place + 2, size(rest))"),
                    "before": col("holders"),
                }
            )
            .where("size(rest) > 0")
            .groupBy("chosen", "rest", "verdict", "before")
            .agg(*agg_exprs)
        )
