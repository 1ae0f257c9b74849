"""Feature engineering, model fitting, ensembling and explanation for any labelled table."""
