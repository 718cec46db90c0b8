"""Data quality audits that report the effects of cleaning and detect inconsistent data."""
