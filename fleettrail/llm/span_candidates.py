"""Candidate span generation and feature extraction for the personal data (PII) classifier.

Generators favor recall. They run independently, so their spans may overlap. Their patterns use bounded backtracking
and no recursion, so matching runs in linear time and is safe on texts of any length.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.llm.expressions import let, cumulative_aggregate

KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "secret",
    "national_id",
    "bank_account",
    "birth_date",
    "address",
)

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from leftmost non-overlapping regex matches. Those passing ``check`` are ``certain``."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda _: F.lit(False)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{8,40}$") & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_KEY_CHAR = "[A-Za-z0-9_+/-]"
_YEAR = "(?:1[0-9]|20)[0-9]{2}"
_ORDINAL = "(?:st|nd|rd|th)"
_NAME = r"\p{Lu}[\p{L}'-]{0,24}+"
# Month name prefixes in English, plus the German, French and Spanish prefixes that differ.
_ENGLISH_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_OTHER_MONTHS = "ene|fév|mär|avr|abr|mai|jui|aoû|ago|okt|dez|déc|dic"
# Street types in English, German, French and Spanish.
_STREETS = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Way|Boulevard|Blvd|Court|Place|Square|Terrace|Close|Crescent"
_GERMAN_STREETS = r"straße|strasse|str\.|weg|gasse|allee|platz"
_FRENCH_STREETS = "rue|avenue|boulevard|chemin|allée|impasse|quai"
_SPANISH_STREETS = "Calle|Avenida|Paseo|Plaza"

_DATES = (
    "[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}",
    rf"[0-9]{{1,2}}(?:{_ORDINAL}|er|\.)? (?:of |de )?(?iu:{_ENGLISH_MONTHS}|{_OTHER_MONTHS})\p{{L}}{{0,7}}+"
    rf"[.,]? (?:de )?{_YEAR}",
    rf"(?:{_ENGLISH_MONTHS})[a-z]{{0,6}}+\.? [0-9]{{1,2}}{_ORDINAL}?,? {_YEAR}",
)
_NUMBER_THEN_STREET = (
    rf"[A-Za-z]?(?: (?:{_NAME}|[0-9]{{1,3}}{_ORDINAL})){{1,4}} (?:{_STREETS})\b",
    rf",? (?i:{_FRENCH_STREETS})(?: (?:de la |de l'|des |du |de |d')?{_NAME}){{1,3}}+",
)
_STREET_THEN_NUMBER = (
    rf"\p{{Lu}}\p{{Ll}}{{2,20}}(?:er )?(?i:{_GERMAN_STREETS})",
    rf"(?:{_SPANISH_STREETS})(?: (?:de la |de los |del |de )?{_NAME}){{1,3}}+,?",
)

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
        ),
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(16, 19)
        & _passes_luhn(_extract_digits(value)),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    CandidateGenerator(
        "phone", r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-][0-9]{2,8}){1,5}+"
    ),
    # The patterns above greedily consume trailing digits. These two fixed formats match a number within a longer run.
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{15,19}+|(?<![0-9]-)[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+"
    ),
    CandidateGenerator(
        "secret",
        rf"(?<!{_KEY_CHAR})(?![A-Za-z][a-z-]*+(?!{_KEY_CHAR})){_KEY_CHAR}{{16,}}+",
    ),
    CandidateGenerator(
        "secret", r"""(?<=[=: "'])(?<=[=:] ?["']?)[^\s"'=:/]{5,}[^\s"'=:/.,;)]"""
    ),
    CandidateGenerator(
        "secret", r"""(?<![^\s"'=:])(?=[A-Za-z_!@#$%&*-]*+[0-9])[\w!@#$%&*-]{4,}+"""
    ),
    CandidateGenerator(
        "national_id", "(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "bank_account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "birth_date", f"(?=[0-9A-Z])(?<![0-9])(?:{'|'.join(_DATES)})(?![0-9])"
    ),
    CandidateGenerator(
        "address", f"(?<![0-9])[0-9]{{1,5}}+(?:{'|'.join(_NUMBER_THEN_STREET)})"
    ),
    CandidateGenerator(
        "address",
        rf"(?=\p{{Lu}})(?:{'|'.join(_STREET_THEN_NUMBER)}) [0-9]{{1,3}}+[a-z]?\b",
    ),
)

# Every candidate contains a match for this pattern, so one cheap search lets plain prose skip all the generators.
_PREFILTER_PATTERN = r"[0-9@:=(\[_+/]|[A-Za-z-][A-Z]"

# Format features of the span text.
_FORMAT_PATTERNS = (
    "[a-z]",
    "[A-Z]",
    "[A-Za-z][0-9]++[A-Za-z]++[0-9]",
    "^[0-9a-f]++$",
    "^(?:AKIA|ASIA|gh[pous]_|sk[-_]|xox[bp]-|AIza)",
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^\(?0[1-9]",
    "^[3-6]",
    r"^(?:[0-9]{4}([./-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\2[0-9]{4})\b",
    r"\.",
    "-",
    " ",
    "::|(?::[^:]{1,4}){6}",
    " (?:Court|Place|Way|Drive|Square|Close)$",
    rf"^{_YEAR}\b",
    r"^\p{L}\p{Ll}*+$",
)
_DIGIT_COUNTS = (1, 7, 9, 10, 13, 20)
# Context keywords that signal a kind of PII. The last pattern signals non-sensitive numbers and codes.
_CUE_PATTERNS = (
    "call|ring|dial|text|(?:tele)?phone|tel|mobile|cell|fax|reach(?:ed)?|contact|whatsapp|number is"
    "|(?:telefon|handy)(?:nummer)?|téléphone|portable|teléfono|móvil",
    "card|visa|mastercard|amex|karte|carte|tarjeta",
    "password|passphrase|passwd|pwd|passwort|kennwort|mot de passe|contraseña",
    "secret|token|(?:api|access|private).?key|bearer",
    "pin|passcode|(?:security|access|verification|login) code",
    "ssn|social security|tax id|passport",
    r"born|birth(?:day|date)?|dob|d\.o\.b|geboren|geburts(?:tag|datum)|née?|naissance|nacid[oa]|nacimiento",
    "order|invoice|serial|isbn|sku|ref|part|ticket|tracking|version|release|build|commit|checksum|sha|page|chapter",
)
# Immediate left context: a partial word, currency symbol, article, preposition, copula or assignment.
_LEFT_CONTEXT_PATTERNS = (
    r"\w[./-]?",
    "[$€£#]",
    r"\b(?i:the|an?|all|this|its|his|her|their|our|top|about|over|some|in|by|since) ",
    r"\b(?i:at|on|to|of|from|outside|unter|au) ",
    r"""(?:\b(?i:is|was|to|ist|lautet|est|es)|:) ["']?""",
    r"""(?:= ?|["'])""",
)
# Immediate right context: a continuation of the same word, or a unit.
_RIGHT_CONTEXT_PATTERNS = (
    r"[./-]?\w",
    r" ?(?:%|(?i:usd|eur|dollars|euros?|km|kg|met(?:er|re)s?|people|items|bytes|characters|minute[ns]|years)\b)",
)


def find_candidates(text: Column) -> Column:
    """Return an array of ``(kind, start, end, certain, features)`` candidates for a non-null text.

    Offsets are zero-based and measured in code points.
    """
    candidates = F.concat(
        *(_run_generator(text, index) for index in range(len(GENERATORS)))
    )

    def with_features(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return F.struct(*fields, _encode_features(span).alias("features"))

    return F.when(
        text.rlike(_PREFILTER_PATTERN), F.transform(candidates, with_features)
    ).otherwise(F.array())


def _run_generator(text: Column, generator_index: int) -> Column:
    """Return the spans matched by one generator, with their offsets and context.

    Matches and gaps alternate, so the cumulative sum of their lengths gives the offsets. The gaps provide the context.
    """
    generator = GENERATORS[generator_index]

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(generator_index).alias("generator"),
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                generator.check(matches[index]).alias("certain"),
                matches[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            cumulative_aggregate(offset_deltas, operator.add), build_span
        )

    def locate_matches(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, generator.pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def _encode_features(span: Column) -> Column:
    """Pack a span's one-hot generator index and boolean format and context features into a bitmask (max 63 bits)."""

    def compute_features(digits: Column) -> Column:
        return F.array(
            span.certain,
            _passes_luhn(digits),
            _passes_mod_97(span.value),
            *(F.length(digits) >= count for count in _DIGIT_COUNTS),
            *(span.value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
            *(
                span.before.rlike(
                    rf"(?iu)(?<!\p{{L}})(?:{cue})(?!\p{{L}})[^\n]{{0,16}}\z"
                )
                for cue in _CUE_PATTERNS
            ),
            span.before.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(_CUE_PATTERNS)})\W{{1,4}}\z"
            ),
            *(span.before.rlike(rf"{pattern}\z") for pattern in _LEFT_CONTEXT_PATTERNS),
            *(span.after.rlike(f"^{pattern}") for pattern in _RIGHT_CONTEXT_PATTERNS),
        )

    empty_mask = F.lit(0).cast("bigint")
    bits = F.aggregate(
        let(_extract_digits(span.value), compute_features),
        empty_mask,
        lambda acc, flag: 2 * acc + flag.cast("int"),
    )
    return F.shiftleft(bits, len(GENERATORS)) + F.call_function(
        "shiftleft", F.lit(1), span.generator
    )
