"""Quality rules as a ledger: measure each text once, and decide from stored bits ever after.

The ledger holds a document's measurements and one failure bit per rule. Policies and ablations
read only those bits, so trying another policy never touches the texts again. Everything here is
built-in functions, and only the ablations shuffle: one row per distinct bitmask and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.documents import bind_once, materialize, text_or_empty

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"

# When each rule fails. A rule's bit is its position here, so new rules go at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "too_many_words": "n_words > 100000",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(names: Iterable[str]) -> int:
    """The bits of the named rules."""
    bits = {name: 1 << position for position, name in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerance`` of the ``minor``."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """The verdict on a bitmask."""
        fatal = failure_bits.bitwiseAND(rule_mask(self.fatal))
        minor = failure_bits.bitwiseAND(rule_mask(self.minor))
        return (fatal == 0) & (F.bit_count(minor) <= self.tolerance)


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_words"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "short_words", "long_words", "many_symbols"),
    minor=("too_many_words", "repeated_lines", "bullet_lines", "ellipsis_lines"),
    tolerance=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, measurements and ``failure_bits``.

    Words are separated by ASCII white space, and a line counts if it has a word. Measured are:

    - ``n_words``, and ``word_chars``: the code points in them;
    - ``n_symbols``: the characters of ``SYMBOL``;
    - ``n_dup_lines``: lines equal to an earlier line;
    - ``n_repeat_words``: words in any 8-word window that the text has twice or more;
    - ``n_lines``, and those of them that begin with a bullet or end in an ellipsis.

    A null or empty text measures 0 throughout and fails ``too_few_words``; a long one is taken
    whole. Every row is judged alone, so repeated rows and null ids stay as they come. Other
    columns are ignored, and no rows give no rows.
    """
    measured = docs.select(
        "doc_id", _compute_text_metrics(text_or_empty()).alias("measurements")
    )
    bits = sum(
        F.expr(fails).cast("long") * rule_mask([name]) for name, fails in RULES.items()
    )
    return measured.select("doc_id", "measurements.*").withColumn("failure_bits", bits)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store and return ``measure_texts``, in the new folder ``path`` or else in the shared one."""
    return materialize(measure_texts(docs), path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``policy_version``. The base rules bind every policy."""
    bits = F.col("failure_bits")
    return ledger.withColumns(
        {
            "base_failed": ~BASE_POLICY.keeps(bits),
            "kept": _passes_policy(bits, policy),
            "policy_version": F.lit(policy.version),
        }
    )


def ablate_rules(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Per policy and rule, what dropping that one rule would change.

    ``n_failed`` documents fail the rule, ``n_failed_alone`` of them no other, and
    ``co_failure_bits`` has every rule that one of them fails. The policy keeps ``n_kept``
    documents; without the rule it would keep ``n_regained`` more, with ``words_regained`` words.
    """
    bits = F.col("failure_bits")
    outcomes = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            (bits.bitwiseAND(rule_mask([name])) != 0).alias("failed"),
            _passes_policy(bits, policy).alias("kept"),
            _passes_policy(bits.bitwiseAND(~rule_mask([name])), policy).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for name in RULES
    ]
    failed = F.col("failed")
    regained = F.col("kept_without") & ~F.col("kept")

    def total(condition: Column, amount: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    return (
        ledger.groupBy(bits)
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*outcomes)))
        .groupBy("policy_version", "rule")
        .agg(
            total(failed).alias("n_failed"),
            total(failed & (F.bit_count(bits) == 1)).alias("n_failed_alone"),
            F.bit_or(F.when(failed, bits).otherwise(0)).alias("co_failure_bits"),
            total(F.col("kept")).alias("n_kept"),
            total(regained).alias("n_regained"),
            total(regained, "words").alias("words_regained"),
        )
    )


def _passes_policy(failure_bits: Column, policy: Policy) -> Column:
    return BASE_POLICY.keeps(failure_bits) & policy.keeps(failure_bits)


def _compute_text_metrics(text: Column) -> Column:
    def measurements(words: Column, lines: Column) -> Column:
        def lines_where(condition: Callable[[Column], Column]) -> Column:
            return F.size(F.filter(lines, lambda line: condition(F.rtrim(line))))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_bullet_lines": lines_where(
                lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•‣◦")
            ),
            "n_ellipsis_lines": lines_where(
                lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0),
        lambda words: bind_once(filled_lines, lambda lines: measurements(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Distinct hashes clear most texts at once; in the others, sorting unites equal windows."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def repeated_starts(ordered: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            return one["text"].eqNullSafe(other["text"])

        repeats = F.filter(
            ordered,
            lambda one, at: same(one, F.get(ordered, at - 1))
            | same(one, F.get(ordered, at + 1)),
        )
        return F.sort_array(repeats["start"])

    def covered(repeats: Column) -> Column:
        new_words = F.transform(
            repeats,
            lambda start, at: F.least(
                start - F.get(repeats, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, count: total + count)

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, at: F.struct(
                value.alias("hash"),
                F.array_join(window(at + 1), " ").alias("text"),
                at.alias("start"),
            ),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind_once(bind_once(F.sort_array(windows), repeated_starts), covered)
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(bind_once(hashes, count))
