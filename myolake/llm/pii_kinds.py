"""PII kind definitions: candidate patterns and the labelers that vote on their matches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from myolake.llm.expressions import array_sum


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. Patterns are Java regexes written to limit backtracking.

    Attributes:
        pattern: Regex that extracts candidates.
        needs: Prefilter regex for a character the text must contain to have any candidates.
        check: Validation rule that every real value satisfies, such as a check digit.
        certain: Whether a candidate that passes `check` is reported regardless of the model score.
        usual, unusual: Full-value format patterns that give positive and negative votes.
        known, unknown: Gazetteer patterns, searched within a value, that give positive and
            negative votes.
        cues: Context keywords that often appear shortly before a real value.
    """

    name: str
    pattern: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    certain: bool = False
    usual: str | None = None
    unusual: str | None = None
    known: str | None = None
    unknown: str | None = None
    cues: str = ""

    def votes(self, match: Column) -> list[Column]:
        """Return each labeler's vote on a candidate: 1 (positive), -1 (negative) or 0 (abstain)."""
        value = match["value"]
        before = match["before"]
        after = match["after"]
        usual_pattern, unusual_pattern = (
            pattern and f"^(?:{pattern})$" for pattern in (self.usual, self.unusual)
        )
        lacks_boundary = before.rlike(r"[\p{L}\p{N}#$/]\z") | after.rlike(
            r"^[\p{L}\p{N}]"
        )
        return [
            when(self.check(value), 1).otherwise(-1) if self.check else lit(0),
            _vote(value, usual_pattern, unusual_pattern),
            _vote(value, self.known, self.unknown),
            _vote(
                before,
                _preceding_cue_pattern(self.cues),
                _preceding_cue_pattern(_NON_PII_NUMBER_CUES),
            ),
            when(lacks_boundary, -1).otherwise(0),
        ]


LABELERS = ("check", "form", "gazetteer", "cue", "boundary")

# Keywords indicating that the following number or title is not PII.
_NON_PII_NUMBER_CUES = (
    "version release build order invoice isbn serial sku tracking section chapter"
)

_CARD_CUES = "card visa mastercard amex credit debit carte karte tarjeta"
_PHONE_CUES = "phone tel telephone call mobile fax"

_SIXTEEN_DIGITS_PATTERN = r"\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})"

_MAIL_PROVIDERS = (
    "gmail googlemail yahoo hotmail outlook icloud protonmail gmx yandex aol"
)
_ROLE_MAILBOXES = "noreply no-reply info support admin postmaster webmaster sales"

# Issuer prefixes for Visa, Mastercard, JCB, Discover and UnionPay card numbers.
_CARD_ISSUERS = "4 5[1-5] 2[2-7] 35 6011 65 62"

_DIALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91"
_TOLL_FREE_CODES = "800 833 844 855 866 877 888"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE"

# Common English, French, German and Spanish given names.
_GIVEN_NAMES = """
    Andrew Barbara Carlos Carmen Charles Christopher Claire Daniel David Elizabeth Emily Emma
    Francisco George Isabel Jacques James Javier Jennifer Jessica John Jorge Joseph Juan Julia
    Karen Katharina Klaus Laura Linda Lukas Manuel Margaret Maria Marie Mark Mary Matthew Michael
    Miguel Monika Nicolas Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
_NON_PERSON_WORDS = """
    Avenue Bank City Company Foundation General Inc Institute License Ltd Public Road Software
    Street United University Version
"""
_STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Square"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?i)(?<!\p{{L}}){_any_of(words)}(?:[^\p{{L}}\n]+\p{{L}}+){{0,2}}[^\p{{L}}\n]*\z"


def _vote(
    text: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    is_positive, is_negative = (
        text.rlike(pattern) if pattern else lit(False)
        for pattern in (positive_pattern, negative_pattern)
    )
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, i: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(i % 2 == 0, digit).otherwise(doubled).cast("int")

    luhn_sum = array_sum(
        transform(split(reverse(_digits(value)), ""), compute_luhn_term)
    )
    return length(_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(translate(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        check=isnotnull,
        certain=True,
        usual=r".{1,64}@.*\.[A-Za-z]{2,}",
        unusual=r".*\.(?:png|jpg|svg|[0-9]+)",
        known=rf"(?i)@{_any_of(_MAIL_PROVIDERS)}\.",
        unknown=rf"(?i)^{_any_of(_ROLE_MAILBOXES)}@",
        cues="email mail contact write courriel correo",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=lambda value: ~value.rlike(
            r"(?<![0-9])0*+(?:[0-9]{4}|[3-9]\d\d|2[6-9]\d|25[6-9])"
        ),
        certain=True,
        usual=r"[1-9]\d\d?(?:\.\d{1,3}){3}",
        unusual=r"\d(?:\.\d){3}",
        unknown=r"^(?:0|10|127|192\.168|255)\.",
        cues="ip address host client login",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        check=_is_card_number,
        certain=True,
        usual=r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        unusual=r".{1,12}|.{24,}",
        known=rf"^(?=.{{15}}){_any_of(_CARD_ISSUERS)}|^3[47].{{13}}",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=lambda value: length(_digits(value)).between(8, 15),
        certain=True,
        usual=r"\+\d{1,3} (?:\(\d{1,4}\)|\d{1,4})(?:[ -]\d{2,8}){1,4}",
        unusual=r"\+\d+\.\d+|.{1,7}",
        known=rf"^\+{_any_of(_DIALLING_CODES)}[ (-]",
        cues=_PHONE_CUES,
    ),
    # A card number adjacent to another number; the "card" pattern merges the two into one match.
    PiiKind(
        "adjoined_card",
        rf"(?<=\d[ -]){_SIXTEEN_DIGITS_PATTERN}(?!\d)|(?<!\d){_SIXTEEN_DIGITS_PATTERN}(?=[ -]\d)",
        check=_is_card_number,
        known=f"^{_any_of(_CARD_ISSUERS)}",
        unknown=f"^(?!{_any_of(_CARD_ISSUERS)})",
        cues=_CARD_CUES,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(.-])(?<!\d )(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![ .-]?\d)",
        usual=r"\([2-9]\d\d\) ?\d{3}-\d{4}|[2-9]\d\d([.-])\d{3}\1\d{4}",
        unusual=r"\(?[01].*",
        unknown=rf"^\(?{_any_of(_TOLL_FREE_CODES)}",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="ssn security taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        check=_is_iban,
        known=f"^{_any_of(_IBAN_COUNTRIES)}",
        unknown=f"^(?!{_any_of(_IBAN_COUNTRIES)})",
        cues="iban account konto compte cuenta",
    ),
    PiiKind(
        "street_address",
        rf"(?<![\w.-])\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_any_of(_STREET_TYPES)}\b",
        unusual=r".* \w\w",
        known=r" \w{3,}$",
        cues="address lives living resides ship deliver",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++",
        needs=r"\p{Lu}",
        known=f"^{_any_of(_GIVEN_NAMES)} ",
        unknown=rf"\b{_any_of(_NON_PERSON_WORDS)}\b",
        cues="mr mrs ms dr prof dear named signed monsieur madame frau",
    ),
)
