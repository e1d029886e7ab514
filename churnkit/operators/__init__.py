"""The shop's cleaning, feature, check, scoring, model and generator steps."""
