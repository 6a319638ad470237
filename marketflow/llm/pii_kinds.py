"""PII kind definitions: candidate patterns, plus the validators, gazetteers and cues for labelers.

Quantifiers in the patterns are possessive or bounded, and start matching only at the beginning of a
run, so a search takes linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    when,
)

from marketflow.llm.expressions import let

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = """Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer
    John Jose Joseph Juan Julia Klaus Laura Linda Louis Lucia Luis Manuel Maria Marie Mary Michael
    Michel Monika Nathalie Nicolas Patricia Paul Peter Petra Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
FAMILY_NAMES = (
    """Anderson Becker Bernard Brown Davis Dubois Durand Fernandez Fischer Garcia Gomez
    Gonzalez Hoffmann Johnson Jones Laurent Lefebvre Leroy Lopez Martin Martinez Meyer Miller Moore
    Moreau Müller Perez Petit Rodriguez Sanchez Schmidt Schneider Schulz Smith Taylor Wagner Weber
    Williams Wilson""".split()
)

# Context words indicating that the following number or name is not PII.
IMPERSONAL_CUES = (
    "version|release|build|order|invoice|serial|isbn|sku|tracking|chapter|section"
)

_MAIL_CUES = "e-?mail|mail|contact|write|reach|courriel|correo"
_PHONE_CUES = "phone|telephone|tel|mobile|cell|fax|call|dial|telefon"
_ROLE_MAILBOX_PATTERN = (
    r"(?i)^(?:no-?reply|info|support|sales|admin|postmaster|webmaster|abuse)\b"
)
_TLD_PATTERN = r"(?i)\b(?:com|org|net|edu|gov|io|eu|uk|de|fr|es)$"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `pattern` matches candidates; each contains a digit if `has_digit` is set, and the substring
    `marker` if given. `is_valid` validates a candidate's format; with `is_certain`, passing
    validation is enough to report it. `listed` and `impersonal` match positive and negative
    gazetteer entries, and `cues` matches context words that precede a candidate. `must_be_listed`
    and `needs_cue` turn a missing gazetteer match or cue, respectively, into a negative vote.
    """

    name: str
    pattern: str
    cues: str
    has_digit: bool = False
    marker: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    is_certain: bool = False
    listed: str | None = None
    impersonal: str | None = None
    must_be_listed: bool = False
    needs_cue: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(total: Column, pos_from_right: Column) -> Column:
            weighted = digits.substr(-pos_from_right, lit(1)).cast("int") * (
                2 - pos_from_right % 2
            )
            return total + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_mod97) == 1
    )


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_MAIL_CUES,
        marker="@",
        is_valid=lambda value: lit(True),
        is_certain=True,
        listed=_TLD_PATTERN,
        impersonal=_ROLE_MAILBOX_PATTERN,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="ip|address|client|host|login|visitor",
        has_digit=True,
        is_valid=_is_ip_address,
        is_certain=True,
        impersonal=r"^(?:0|10|127|255|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
        has_digit=True,
        is_valid=_is_card_number,
        is_certain=True,
        listed=r"^(?=.{14})(?:2[2-7]|3[04-8]|4|5[1-5]|6011|62|65)",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        marker="+",
        is_valid=lambda value: length(_extract_digits(value)).between(10, 15),
        is_certain=True,
        listed=r"^\+(?:1|7|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])",
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][\x20().-]{0,2})"
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        cues=_PHONE_CUES,
        has_digit=True,
        is_valid=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++\x20?\[at\]\x20?[\w-]++(?:(?:\x20?\[dot\]\x20?|\.)[\w-]++)++",
        cues=_MAIL_CUES,
        marker="[at]",
        is_valid=lambda value: value.rlike("[A-Za-z]{2}$"),
        listed=_TLD_PATTERN,
        impersonal=_ROLE_MAILBOX_PATTERN,
    ),
    PiiKind(
        "social_security_number",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        cues="ssn|social security|taxpayer",
        has_digit=True,
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?\b",
        cues="iban|account|transfer|compte|konto|cuenta",
        has_digit=True,
        is_valid=_is_iban,
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
        has_digit=True,
        needs_cue=True,
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Miss|Mrs|Mr|Ms|Dr)(?:\x20\p{Lu}\p{Ll}++){1,2}",
        cues="mr|mrs|ms|miss|dr|prof|dear|name|signed|regards|monsieur|madame|herr|frau",
        listed=rf"\b(?:{'|'.join(GIVEN_NAMES)})\x20",
        impersonal=r"\b(?:Avenue|Bank|City|Company|Foundation|Inc|License|Ltd|Street|University)\b",
        must_be_listed=True,
    ),
)
