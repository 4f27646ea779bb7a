"""Build configuration: URLs, prefixes, the source tag and the build time.

Every value that ends up inside a document lives in one frozen object so that a
build is reproducible: the same inputs and the same ``BuildConfig`` give the
same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Profile and extension URLs of the FHIR implementation guide that the
# Consent and ResearchStudy documents declare.
CONSENT_PROFILE = (
    "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/ncpi-research-access-policy"
)
STUDY_PROFILE = "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/ncpi-research-study"
DESCRIPTION_URL = (
    "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/access-policy-description"
)
WEBSITE_URL = "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/research-web-link"
DISEASE_LIMITATION_URL = (
    "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/disease-limitation"
)
STUDY_DESIGN_URL = "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/research-study-design"
ASSOCIATED_PARTY_URL = (
    "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/research-study-associated-party"
)
ACKNOWLEDGEMENT_URL = (
    "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/research-study-acknowledgement"
)
CITATION_URL = "https://nih-ncpi.github.io/ncpi-fhir-ig-2/StructureDefinition/research-study-citation"

# Identifier-system prefixes: the global-id namespace and the study-code
# namespace (the latter ends in '/', and is joined as given).
GLOBAL_ID_PREFIX = "https://dewrangle.com/includedcc"
SYSTEM_PREFIX = "https://includedcc.org/fhir/"

# Tag written into every staging row.
SOURCE_TAG = "include"

# Fixed constant codings of every Consent document.
SCOPE_SYSTEM = "http://hl7.org/fhir/ValueSet/consent-scope"
CATEGORY_SYSTEM = "http://terminology.hl7.org/CodeSystem/consentcategorycodes"

# Build time used when none is given: a fixed instant keeps reruns identical.
# Pass the run's logical time (or set spark.fhirloom.asOf) for production.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

AS_OF_CONF = "spark.fhirloom.asOf"


@dataclass(frozen=True)
class BuildConfig:
    """Everything a build writes into documents besides the source data."""

    as_of: datetime = DEFAULT_AS_OF
    consent_profile: str = CONSENT_PROFILE
    study_profile: str = STUDY_PROFILE
    description_url: str = DESCRIPTION_URL
    website_url: str = WEBSITE_URL
    disease_limitation_url: str = DISEASE_LIMITATION_URL
    study_design_url: str = STUDY_DESIGN_URL
    associated_party_url: str = ASSOCIATED_PARTY_URL
    acknowledgement_url: str = ACKNOWLEDGEMENT_URL
    citation_url: str = CITATION_URL
    global_id_prefix: str = GLOBAL_ID_PREFIX
    system_prefix: str = SYSTEM_PREFIX
    source_tag: str = SOURCE_TAG

    def with_(self, **changes) -> "BuildConfig":
        return replace(self, **changes)

    @property
    def as_of_utc(self) -> datetime:
        ts = self.as_of
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        return ts.astimezone(timezone.utc)

    @property
    def last_updated(self) -> str:
        """The build time as FHIR instant text, in UTC, to the second."""
        return self.as_of_utc.strftime("%Y-%m-%dT%H:%M:%SZ")


def config_for(spark: SparkSession, **overrides) -> BuildConfig:
    """The default configuration, with the build time taken from the session.

    A scheduler sets ``spark.fhirloom.asOf`` (ISO 8601) to the run's logical
    time so that a rerun of the same run writes identical documents.
    """
    as_of = spark.conf.get(AS_OF_CONF, None)
    cfg = BuildConfig()
    if as_of:
        parsed = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
        cfg = cfg.with_(as_of=parsed)
    return cfg.with_(**overrides) if overrides else cfg
