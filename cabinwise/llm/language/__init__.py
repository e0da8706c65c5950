"""Language identification using prediction by partial matching (PPM)."""

from cabinwise.llm.language.identification import (
    UNDETERMINED,
    drop_unidentified,
    fit_languages,
    identify_languages,
)

__all__ = ["UNDETERMINED", "drop_unidentified", "fit_languages", "identify_languages"]
