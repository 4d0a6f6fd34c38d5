"""The resolution rule as data.

A :class:`ResolutionPolicy` names the ranked sources, the population order of
the usable codes, the "other" code and the unknown codes. Every resolution
operator takes one, so the same code resolves any coded attribute, and the
declared variants of the rule (pooled counting, four ranked sources) are just
other policy values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Usable ethnicity codes in order of prevalence in the general population of
# England and Wales (2011 census); the last tie-breaker of the rule.
POPULATION_ORDER = ("A", "C", "H", "J", "N", "L", "M", "B", "K", "D", "R", "F", "G", "P", "E")
# The catch-all "any other ethnic group" code, demoted below every usable code.
OTHER_CODE = "S"
# Codes meaning the ethnicity is not known or was not stated.
UNKNOWN_CODES = ("99", "X", "Z")
# All nineteen codes of the controlled vocabulary.
ETHNICITY_CODES = tuple(sorted(POPULATION_ORDER)) + (OTHER_CODE,) + ("Z", "X", "99")
# Legacy single-digit codes that older hospital extracts still carry.
LEGACY_CODES = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9")

# Store code systems and the store codes of the feeds.
CODESYSTEM_SOURCE = "source"
CODESYSTEM_GROUP = "group"
CODESYSTEM_PROGRAMME = "programme"
CODESYSTEM_ETHNICITY = "reported_ethnicity_code"
CODESYSTEM_ANCESTRY = "ancestry"
REQUIRED_CODESYSTEMS = (
    CODESYSTEM_SOURCE, CODESYSTEM_GROUP, CODESYSTEM_PROGRAMME, CODESYSTEM_ETHNICITY,
)
SOURCE_APC = "hes_apc"
SOURCE_AE = "hes_ae"
SOURCE_OP = "hes_op"
SOURCE_DAMS = "dams"

# Constant attributes the admissions load gives every participant it sees.
DEFAULT_GROUP = "100k_ca"
DEFAULT_PROGRAMME = "100k"
DEFAULT_IN_NGRL = True

# Source tags used by the profiling report (not store codes).
TAG_APC = "HES_APC"
TAG_OP = "HES_OP"
TAG_AE = "HES_AE"
TAG_CANCER = "DAMS_CA"
TAG_RARE_DISEASE = "DAMS_RD"


@dataclass(frozen=True)
class ResolutionPolicy:
    """Parameters of the rule that picks one code per participant.

    ``source_order`` lists the ranked sources, best first; a code seen only in
    an unranked source is no candidate. ``population_order`` lists the usable
    codes, most prevalent first. With ``pooled`` set, a code's reports are
    counted across all ranked sources together instead of per source.
    """

    source_order: tuple[str, ...] = (SOURCE_APC, SOURCE_DAMS)
    population_order: tuple[str, ...] = POPULATION_ORDER
    other_code: str = OTHER_CODE
    unknown_codes: tuple[str, ...] = UNKNOWN_CODES
    fallback_code: str = "99"
    pooled: bool = False

    def with_sources(self, *sources: str) -> "ResolutionPolicy":
        return replace(self, source_order=tuple(sources))


DEFAULT_POLICY = ResolutionPolicy()
POOLED_POLICY = ResolutionPolicy(pooled=True)
FOUR_SOURCE_POLICY = ResolutionPolicy(
    source_order=(SOURCE_APC, SOURCE_AE, SOURCE_OP, SOURCE_DAMS)
)
