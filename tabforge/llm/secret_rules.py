"""Regex detection rules for the secret scanner."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Reports the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least
    ``min_length`` characters. The pattern must be valid in both RE2, which prefilters candidate
    texts, and Python's ``re``. Case folding and word boundaries are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that changing the rule invalidates its cached scan results."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# A PEM block: the BEGIN line, headers and long base64 lines. Short lines match only at the end of the block or text.
_GAP = r"(?:\s|\\[rn])*"
_BASE64 = "[A-Za-z0-9+/=]"
_PRIVATE_KEY = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_GAP}(?:(?:Proc-Type|DEK-Info): [\w,-]+|{_BASE64}{{20,}}))*"
    rf"(?:(?:{_GAP}{_BASE64})*{_GAP}-----END [A-Z ]+-----|{_GAP}{_BASE64}+$)?"
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    # A bare header matches but is not reported. This avoids rescanning a long run from each "-eyJ" it contains.
    SecretRule(
        "jwt",
        r"\beyJ[A-Za-z0-9_-]{8,}(\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,})?",
        group=1,
    ),
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES
