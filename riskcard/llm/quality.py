"""Text quality rules, with results stored in a ledger of failure bitmasks.

The texts are scanned once to compute their measures and set one bit per failed rule. A versioned
policy over those bits then decides which texts to keep. Trying another policy or measuring a rule's
impact therefore only reads the ledger.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError
from riskcard.llm.frames import column
from riskcard.llm.quality_measures import INSULTS, MEASURES, compute_text_measures
from riskcard.sources.folder import Folder

MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate, over the measures or any other column, that is true if a text fails."""

    name: str
    fails_if: str


# A rule's index is its bit position, so append new rules at the end.
RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbol_noise", "100 * n_symbols > 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule("few_real_words", "100 * n_letter_words < 70 * n_words"),
    Rule("shouting", "100 * n_upper > 50 * n_letters"),
    Rule("only_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("cut_off_lines", "100 * n_cut_off_lines > 30 * n_lines"),
    Rule("abusive", "n_listed_kinds >= 2 AND 200 * n_listed_words > n_words"),
    Rule("stuttering", "100 * n_echo_words > 25 * n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a text that fails no ``required`` rule and at most ``tolerated`` ``advisory`` rules."""

    version: int
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column, rules: Sequence[Rule] = RULES) -> Column:
        required_failures = failure_bits.bitwiseAND(rule_bitmask(self.required, rules))
        advisory_failures = failure_bits.bitwiseAND(rule_bitmask(self.advisory, rules))
        return (required_failures == 0) & (
            F.bit_count(advisory_failures) <= self.tolerated
        )


MINIMAL_POLICY = QualityPolicy(version=1, required=("too_short", "repeated_passages"))
# "abusive" is only advisory: without labels, we can't tell if blocklisted words are used as insults.
UNLABELLED_POLICY = QualityPolicy(
    version=3,
    required=(
        *MINIMAL_POLICY.required,
        "symbol_noise",
        "few_real_words",
        "shouting",
        "stuttering",
    ),
    advisory=(
        "repeated_lines",
        "odd_word_length",
        "only_bullets",
        "cut_off_lines",
        "abusive",
    ),
    tolerated=1,
)
STANDARD_POLICY = QualityPolicy(
    version=4,
    required=(*UNLABELLED_POLICY.required, "abusive"),
    advisory=("repeated_lines", "odd_word_length", "only_bullets", "cut_off_lines"),
    tolerated=1,
)


def rule_bitmask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask of the named rules."""
    bit_by_name = {rule.name: 1 << index for index, rule in enumerate(rules)}
    if unknown := set(names) - bit_by_name.keys():
        raise InvalidInputError(f"Unknown rules: {', '.join(sorted(unknown))}")
    return sum(bit_by_name[name] for name in set(names))


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocklist: Sequence[str] = INSULTS,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's measures and ``failure_bits``, without a shuffle.

    A null or empty text has no words, so it fails ``too_short``. A predicate that evaluates to null
    passes. Rows are evaluated independently and never truncated, and duplicates are preserved. The
    default blocklist is English; ``blocklists.learn_blocklist`` can learn one for any language.
    """
    if len(rules) > MAX_RULES or len({rule.name for rule in rules}) < len(rules):
        raise InvalidInputError(
            f"A ledger takes up to {MAX_RULES} rules with distinct names"
        )
    bits = [
        F.when(F.expr(rule.fails_if), 1 << index).otherwise(0)
        for index, rule in enumerate(rules)
    ]
    with_measures = compute_text_measures(docs, blocklist, text_col)
    return with_measures.withColumn("failure_bits", sum(bits, F.lit(0).cast("long")))


def apply_policy(
    ledger: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    is_kept = policy.keeps(F.col("failure_bits"), rules)
    return ledger.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def ablate_rules(
    ledger: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Report each rule's impact under a policy, using counts aggregated by failure bitmask.

    ``n_failed`` is the number of texts that fail the rule. Removing the rule would keep
    ``n_regained`` more texts, containing ``words_regained`` words. Making it required would drop
    ``n_lost`` more. An empty ledger produces no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_names = F.array(*[F.lit(rule.name) for rule in rules])
    bits = F.col("failure_bits")
    rule_bit = F.expr("shiftleft(1L, bit)")
    is_failed = bits.bitwiseAND(rule_bit) != 0
    is_kept = policy.keeps(bits, rules)
    is_regained = ~is_kept & policy.keeps(
        bits.bitwiseAND(F.bitwise_not(rule_bit)), rules
    )

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("*", F.posexplode(rule_names).alias("bit", "rule"))
        .groupBy("bit", "rule")
        .agg(
            sum_if(is_failed, "n_docs").alias("n_failed"),
            sum_if(is_regained, "n_docs").alias("n_regained"),
            sum_if(is_regained, "n_words").alias("words_regained"),
            sum_if(is_failed & is_kept, "n_docs").alias("n_lost"),
        )
    )


def save_ledger(
    evaluated: DataFrame,
    folder: Folder,
    rules: Sequence[Rule] = RULES,
    blocklist: Sequence[str] = INSULTS,
    id_col: str = "doc_id",
) -> str:
    """Write a new ledger of ids, measures and failure bits, along with its rules and blocklist.

    Returns a digest of the rules and blocklist. Together with a policy version, it uniquely
    identifies a filter.
    """
    folder.create_table(
        "ledger", evaluated.select(column(id_col), *MEASURES, "failure_bits")
    )
    metadata = {
        "rules.json": list(map(asdict, rules)),
        "blocklist.json": sorted(set(blocklist)),
    }
    for filename, content in metadata.items():
        folder.write_json(filename, content)
    return hashlib.sha256(json.dumps(metadata).encode()).hexdigest()[:16]


def load_ledger(folder: Folder) -> tuple[DataFrame, list[Rule]]:
    """Load a saved ledger and the rules needed to interpret its failure bits."""
    return folder.read_table("ledger"), [
        Rule(**rule) for rule in folder.read_json("rules.json")
    ]
