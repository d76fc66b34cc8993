"""Column expressions: name keys, tiers, bands, capped profiles, rounding and text formatting."""

from prospectlens.functions.names import name_key, name_key_loose
from prospectlens.functions.numeric import decimal_text, percent_text, round_half_even
from prospectlens.functions.ratings import (
    capped_scale,
    feature_cap,
    feature_label,
    percentile_band,
    rating_band,
    star_label,
    star_stars,
)

__all__ = [
    "capped_scale",
    "decimal_text",
    "feature_cap",
    "feature_label",
    "name_key",
    "name_key_loose",
    "percent_text",
    "percentile_band",
    "rating_band",
    "round_half_even",
    "star_label",
    "star_stars",
]
