"""Labeled training sentences for the default personal data (PII) model. All values are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettrail.llm.expressions import typed_literal

# In a value template, the placeholder {d4} expands to four random characters (or words) from alphabet d.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "X": string.ascii_uppercase + "234567",
    "x": string.ascii_letters + string.digits,
    "p": "!@#$%&*",
    "Y": [str(year) for year in range(1700, 2030)],
    "M": "January Feb. April May June Aug September".split(),
    "m": "Januar Mai Oktober février juin décembre abril agosto".split(),
    "S": "Street Street St Road Rd Avenue Ave Lane Boulevard Terrace Court Place Way Drive Square Close".split(),
    "T": "Court Court Place Way Drive Square Close".split(),
}
_EMAILS = (
    "{a5}.{d2}@{a6}.example",
    "{a6} [at] {a5} [dot] example",
    "{a4}(at){a7}.test",
)
_IP_ADDRESSES = (
    "192.0.2.{n2}",
    "2001:db8::{h4}:{h3}",
    "2001:db8:{h4}:{h2}:{h4}:{h4}:{h3}:{h4}",
)
_PHONES = ("({n3}) {n3}-{d4}", "{n3}-{n3}-{d4}", "{n3}.{n3}.{d4}")
_TRUNK_PHONES = (
    "0{n2} {d4} {d4}",
    "0{n4} {d6}",
    "0{n3} {d3} {d4}",
    "(0{n2}) {d4} {d4}",
)
_AMBIGUOUS_PHONES = (
    "0{n2} {d7}",
    "0{n1} {d2} {d2} {d2} {d2}",
    "{n3} {d3} {d3}",
    "{n3}-{d4}",
    "0{n3}/{d6}",
)
_DATES = ("19{d2}-0{n1}-1{d1}", "1{d1}.0{n1}.19{d2}", "0{n1}/2{d1}/19{d2}")
_WRITTEN_DATES = (
    "{M1} {n1}, {Y1}",
    "{M1} 1{d1}th {Y1}",
    "2{d1} {M1} {Y1}",
    "{n1}. {m1} {Y1}",
    "1{d1} de {m1} de {Y1}",
)
_ANY_DATES = (*_DATES, *_WRITTEN_DATES, "{n1}/{n1}/{d2}", "1{d1}-0{n1}-{Y1}")
_PASSWORDS = (
    "{a6}{d2}",
    "{a5}{d1}{a4}",
    "{A1}{a5}{Y1}{p1}",
    "{A1}{p1}{a3}{d1}{a2}",
    "{a6}-{a7}-{d2}",
    "{x7}{d1}{x2}",
)
_STREET_ADDRESSES = (
    "{n3} {A1}{a6} {S1}",
    "{n2} {A1}{a4} {A1}{a5} {S1}",
    "{n2}{A1} {A1}{a5} {S1}",
    "{n1} {A1}{a7} {S1}",
)
_NON_ENGLISH_STREET_ADDRESSES = (
    "{A1}{a5}straße {n2}",
    "{A1}{a4}weg {n1}a",
    "{n2} rue du {A1}{a6}",
    "Avenida de {A1}{a6} {n2}",
)
_YEARS = ("{Y1}", "{Y1}-{Y1}", "{Y1}/{d2}", "{Y1}s")
_AMOUNTS = (
    "{n2}-{n2}",
    "{n3}.{d1}",
    "{n3} 000",
    "{n1} {d3} 000",
    "{n1}.00-1{d1}.30",
    "{n1}00-{n2}0",
    "{n2}00",
)
_DIGESTS = ("{h18}", "{h32}", "{h40}")
_SERIALS = (*_PHONES, *_AMBIGUOUS_PHONES, "{d15}", "{d3}-{d2}-{d4}")
_LONG_IDENTIFIERS = (
    "{A18}",
    "{a7}_{a5}_{a6}",
    "{a8}{A1}{a9}",
    "{a5}/{a6}/{a7}",
    "{a9}",
    "{h6}",
)

# Each entry is (PII kind or None for hard negatives, left contexts, value templates).
_TEMPLATES = (
    ("email", ("", "write to ", "Contact: "), _EMAILS),
    ("ip", ("", "logged in from ", "host="), _IP_ADDRESSES),
    (
        "card",
        ("", "card number ", "paid with Visa "),
        ("4{d15}", "5{d3} {d4} {d4} {d4}"),
    ),
    ("card", ("Amex ", "card: ", "Karte "), ("37{d13}", "34{d2} {d6} {d5}", "36{d12}")),
    (
        "phone",
        ("", "", "call me on ", "Tel. "),
        ("+1 ({n3}) 555-{d4}", "+{n2} {n3} {d7}", *_PHONES),
    ),
    (
        "phone",
        ("phone ", "Telefon: ", "mobile number is ", "reach us at "),
        _AMBIGUOUS_PHONES,
    ),
    (
        "phone",
        ("", "ring ", "dial ", "text us on ", "call her at ", "her number is "),
        _TRUNK_PHONES,
    ),
    (
        "phone",
        ("fax ", "cell: ", "my number is ", "call on "),
        ("{n3} {d3} {d4}", *_AMBIGUOUS_PHONES),
    ),
    ("secret", ("", "", "using "), ("AKIA{X16}", "ghp_{x36}", "sk-{x32}")),
    (
        "secret",
        ('token = "', "password=", "api_key: ", "Bearer "),
        (*_DIGESTS, "{x24}"),
    ),
    ("secret", ("password: ", "pwd=", "secret = '"), (*_PASSWORDS, "{x10}", "{a9}")),
    (
        "secret",
        (
            "his password is ",
            "the passphrase was ",
            "reset your password to ",
            "Kennwort ",
        ),
        _PASSWORDS,
    ),
    (
        "secret",
        ("secret: ", "token: ", "access key ", "the token is "),
        ("{x7}{d1}{x8}", "{h20}"),
    ),
    (
        "secret",
        ("PIN: ", "her pin is ", "passcode ", "the login code was "),
        ("{n4}", "{d6}"),
    ),
    ("national_id", ("", "SSN ", "social security no. "), ("9{d2}-{d2}-{d4}",)),
    (
        "bank_account",
        ("", "IBAN ", "transfer to "),
        ("DE00 {d4} {d4} {d4} {d4} {d2}", "GB00{A4}{d14}"),
    ),
    (
        "birth_date",
        ("born on ", "date of birth: ", "DOB ", "geboren am ", "his birthday is the "),
        _ANY_DATES,
    ),
    (
        "address",
        ("lives at ", "send it to ", "address: ", "the owner of "),
        (*_STREET_ADDRESSES, "{Y1} {A1}{a6} {S1}"),
    ),
    (
        "address",
        ("", "my home is "),
        ("{n3} {A1}{a6} Street", "{n2}{A1} {A1}{a4} {A1}{a5} Road"),
    ),
    (
        "address",
        ("", "wohnt in ", "habite au ", "vive en ", "Adresse: "),
        _NON_ENGLISH_STREET_ADDRESSES,
    ),
    (None, ("order ", "invoice no. ", "serial ", "part #", "tracking "), _SERIALS),
    (
        None,
        ("", "", "about ", "$"),
        (
            "{d4}",
            "{d8}",
            "{d13}",
            "{d22}",
            "{n2} {d3} {d3}",
            "{n3}.{d2}",
            "19{d2}-20{d2}",
        ),
    ),
    (
        None,
        ("", "", "code ", "years "),
        ("{d16}", "{d18}", "{d4} {d4} {d4} {d4}", "19{d2} 19{d2} 20{d2} 20{d2}"),
    ),
    (None, ("", "published ", "Date: "), (*_ANY_DATES, "1{d1}:3{d1}:4{d1}")),
    (
        None,
        ("opened on ", "the deadline is ", "the act of ", "due by ", "call on ", "am "),
        _ANY_DATES,
    ),
    (
        None,
        ("", "logged at ", "call ended "),
        tuple(date + " 1{d1}:3{d1}" for date in _DATES),
    ),
    (
        None,
        ("", "version ", "build "),
        ("{n1}.{d1}.{n4}.{n3}", "{n1}.{d2}.{d2}", "ISBN 978-{d1}-{d2}-{d6}-{d1}"),
    ),
    (
        None,
        ("", "commit ", "checksum: ", "id="),
        (*_DIGESTS, "{h8}-{h4}-{h4}-{h4}-{h12}"),
    ),
    (None, ("", "see ", "Note: ", "colour=", "key="), _LONG_IDENTIFIERS),
    (None, ("", "model "), ("{A2}{d12}", "{A2}{d2} {A4} {d4}")),
    (
        None,
        ("", "in ", "chapter "),
        ("20{d2} {A1}{a5} {A1}{a7}", "{n2} {A1}{a4} {A1}{a3} {A1}{a6}"),
    ),
    # PII cue words also occur in non-sensitive contexts, and street suffixes also end names that are not addresses.
    (
        None,
        ("the ", "a ", "in ", "their ", "since ", "", "page "),
        ("{Y1} {A1}{a6} {S1}", "{n1} {A1}{a5} {T1}"),
    ),
    (None, ("the ", "all ", "about ", "some ", "chapter "), _STREET_ADDRESSES),
    (None, ("", "ein "), ("{A1}{a3}weg {n2} Meter", "{A1}{a4}platz {n1} km")),
    (
        None,
        (
            "call for entries ",
            "phone sales of ",
            "will reach ",
            "mobile use is ",
            "ring in ",
        ),
        _YEARS + _AMOUNTS,
    ),
    (
        None,
        (
            "born in ",
            "birth rate was ",
            "card games of ",
            "a pin from ",
            "it is ",
            "up to ",
        ),
        _YEARS + _AMOUNTS,
    ),
    (
        None,
        ("secret until ", "token price is ", "password leak of ", "password rules in "),
        _YEARS + _AMOUNTS,
    ),
    (
        None,
        ("one secret: ", "a small token: ", "their secret: ", "Hint: "),
        ("{a6}", "{a9}", "{A1}{a7}"),
    ),
    (
        None,
        ("", "a ", "it is ", "password uses ", "secret tests of "),
        ("{A3}-{d3}", "{A2}{d4}", "{a5}-{d1}"),
    ),
)
_PREFIXES = (
    "",
    "Thanks. ",
    "as noted before, ",
    "The form says ",
    "und dann ",
    "Hello,\n",
)
_SUFFIXES = ("", ".", ", she said", " and more", " today.", "\nRegards", " (see above)")


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 200, seed: int = 0
) -> DataFrame:
    """Generate rows of synthetic ``text`` labeled with PII ``spans`` as ``(kind, start, end)`` structs."""
    rng, examples = random.Random(seed), []
    for kind, left_contexts, value_templates in _TEMPLATES * per_template:
        prefix = rng.choice(_PREFIXES) + rng.choice(left_contexts)
        value = _with_check_digits(
            kind, _fill_template(rng.choice(value_templates), rng)
        )
        closing_quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
            if kind
            else []
        )
        examples.append(
            {
                "text": prefix + value + closing_quote + rng.choice(_SUFFIXES),
                "spans": spans,
            }
        )
    rows = typed_literal(
        examples,
        "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>",
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        r"\{(\w)(\d+)}",
        lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
        template,
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    compact = value.replace(" ", "")
    if kind == "card":
        total = sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(reversed(compact[:-1]))
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "bank_account":
        number = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
        return f"{value[:2]}{98 - number % 97:02d}{value[4:]}"
    return value
