"""Regex rules for detecting credentials."""

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_extract, when

from myolake.llm.expressions import find_all


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of a Java regex `pattern`.

    Attributes:
        shortest: Minimum secret length in characters. Shorter matches are dropped, not retried.
        secret_group: The capture group that contains the secret.
        needs: A substring of every match, used as a prefilter to skip most blobs quickly.
    """

    kind: str
    pattern: str
    shortest: int = 1
    secret_group: int = 0
    needs: str = ""

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(hashlib.sha256(repr(astuple(self)).encode()).digest()[:7])

    def matches(self, text: Column) -> Column:
        """Return the matches in `text`, in the same format as `find_all`."""

        def meets_min_length(match: Column) -> Column:
            secret = regexp_extract(match["value"], self.pattern, self.secret_group)
            return (
                length(secret if self.secret_group else match["value"]) >= self.shortest
            )

        prefiltered_text = when(text.contains(self.needs), text).otherwise("")
        return F.filter(find_all(prefiltered_text, self.pattern), meets_min_length)


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        shortest=12,
        secret_group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", needs="AKIA"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{1,40}-----)?",
        needs="PRIVATE KEY",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needs=".eyJ"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}+", needs="_"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", needs="xox"),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", needs="://"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}+=*+", needs="Bearer "),
)

RULES = GENERIC_RULES + FORMAT_RULES
