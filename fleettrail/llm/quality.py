"""Quality rules, kept as a ledger of failure bits.

Reading the texts is the costly part, so it happens once: :func:`ledger` measures each document and sets one bit for
every rule that it fails. A :class:`Policy` is a versioned pair of bit masks. Applying one, comparing two, or asking
what each rule costs is bit arithmetic over the stored ledger. Everything here is made of built-in functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettrail.llm.expressions import (
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from fleettrail.operators.spreading import prevent_inlining

# When each rule fails, given a document's measurements. A rule's bit is its place here, so add new ones at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 12 * m.n_words,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "teaser_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "some_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "no_sentences": lambda m: m.n_sentence_marks == 0,
}

_PHRASE_WORDS = 3


def rule_mask(*rules: str) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerance`` of the ``doubtful`` ones."""

    version: int
    fatal: int
    doubtful: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """The verdict on a document with these failures."""
        doubts = F.bit_count(failure_bits.bitwiseAND(self.doubtful))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (doubts <= self.tolerance)


BASE_POLICY = QualityPolicy(version=1, fatal=rule_mask("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | rule_mask("many_symbols", "repeated_lines", "few_letters", "shouting"),
    doubtful=rule_mask(
        "short_words",
        "long_words",
        "bullet_list",
        "teaser_lines",
        "some_repeated_lines",
        "no_sentences",
    ),
    tolerance=1,
)


def ledger(documents: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``carry`` columns, the :func:`measurements` of its ``text``, and ``failure_bits``.

    There is no shuffle. A null text counts as empty, and so is too short. A very long text is measured whole.
    Repeated rows stay repeated, and an empty table stays empty. Columns that are not carried are ignored, and a
    carried one that is named like a measurement gives way to it.
    """
    measured = with_struct_fields(
        documents.select(*carry, "text"), compute_text_metrics(F.col("text"))
    ).drop("text")
    return measured.withColumn("failure_bits", _failure_bits(F.struct("*")))


def apply_policy(
    entries: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """A ledger with a policy's verdict ``kept`` and its ``policy_version``, in place of any earlier ones."""
    return entries.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """The documents that a policy keeps, with all their columns, in one pass without a shuffle."""
    bits = unique_column_name(documents, "failure_bits")
    judged = documents.withColumn(
        bits, prevent_inlining(let(compute_text_metrics(F.col("text")), _failure_bits))
    )
    return judged.filter(policy.keeps(F.col(bits))).drop(bits)


def compute_rule_ablations(
    entries: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each ``rule`` that some document fails, what it costs under a policy.

    ``n_failed`` documents fail it. ``n_regained`` of them, with ``words_regained`` words, would be kept if that rule
    alone were dropped. ``always_with`` names the rules that all of them fail too, and ``ever_with`` those that some do.
    """
    bits, bit = F.col("failure_bits"), F.col("bit")
    each_rule = F.create_map(
        *(F.lit(part) for rule in RULES for part in (rule, rule_mask(rule)))
    )
    others = bits.bitwiseXOR(bit)
    regained = policy.keeps(others) & ~policy.keeps(bits)
    return (
        _aggregate_by_failure_mask(entries)
        .select("*", F.explode(each_rule).alias("rule", "bit"))
        .filter(bits.bitwiseAND(bit) != 0)
        .groupBy("rule")
        .agg(
            F.sum("n_documents").alias("n_failed"),
            F.sum(F.when(regained, F.col("n_documents")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(regained, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            rule_names(F.bit_and(others)).alias("always_with"),
            rule_names(F.bit_or(others)).alias("ever_with"),
        )
    )


def compare_policies(
    entries: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """The documents and words for each pair of verdicts ``kept_before`` and ``kept_after`` that occurs."""
    bits = F.col("failure_bits")
    kept = before.keeps(bits).alias("kept_before"), after.keeps(bits).alias(
        "kept_after"
    )
    verdicts = _aggregate_by_failure_mask(entries).groupBy(*kept)
    return verdicts.agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def rule_names(bits: Column) -> Column:
    """The names of the rules whose bits are set."""
    return F.array_compact(
        F.array(
            *(F.when(bits.bitwiseAND(rule_mask(rule)) != 0, rule) for rule in RULES)
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts over a whole text. Words are separated by ASCII white space, and lines count if they have one.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines equal to an earlier one, and
    ``n_repeat_words`` the words inside any occurrence of a three-word phrase that the text has more than once.
    """
    text = null_to_empty(text)

    def measure(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        counts = {
            "n_words": F.size(words),
            "word_chars": parts.word_chars,
            "n_symbols": F.regexp_count(parts.marks, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": F.size(lines),
            "n_letters": parts.word_chars
            - F.regexp_count(parts.marks, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(parts.marks, F.lit(r"\p{Lu}")),
            "n_sentence_marks": F.regexp_count(parts.marks, F.lit("[.!?。！？।؟]")),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def take_apart(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            words.alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias(
                "lines"
            ),
            F.length(joined).alias("word_chars"),
            # What is left without the common letters is short, so counting its kinds of character is cheap.
            F.regexp_replace(joined, "[a-z]+", "").alias("marks"),
        )

    return let(
        let(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), take_apart), measure
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return F.right(line, F.lit(8)).rlike(r"(\.\.\.|…)\s*$")


def _count_repeated_phrase_words(words: Column) -> Column:
    """Sorting phrase hashes finds the few phrases that may repeat, and sorting those by their words settles it."""
    starts = F.slice(
        words, 1, F.greatest(F.size(words) - (_PHRASE_WORDS - 1), F.lit(0))
    )

    def phrase(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_PHRASE_WORDS)]

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *phrase(start)).alias("phrase"), start.alias("start")
        )

    hash_and_start = F.transform(
        starts,
        lambda _, start: F.shiftleft(F.xxhash64(*phrase(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_duplicates_by_key(
        hash_and_start, lambda packed: F.shiftright(packed, 32)
    )
    repeats = _filter_duplicates_by_key(
        F.transform(suspects, spelled_out), lambda suspect: suspect.phrase
    )
    covered = F.transform(
        repeats,
        lambda repeat: F.sequence(repeat.start, repeat.start + (_PHRASE_WORDS - 1)),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. The key must lead their sort order."""

    def among_neighbours(ordered: Column) -> Column:
        def has_twin(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(ordered, index - 1))) | (
                key(item) == key(F.get(ordered, index + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), among_neighbours)


def _failure_bits(measured: Column) -> Column:
    bits = (
        F.when(fails(measured), rule_mask(rule)).otherwise(0)
        for rule, fails in RULES.items()
    )
    return reduce(lambda low, high: low.bitwiseOR(high), bits).cast("bigint")


def _aggregate_by_failure_mask(entries: DataFrame) -> DataFrame:
    """The ledger shrunk to one row for each combination of failures."""
    return entries.groupBy("failure_bits").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
