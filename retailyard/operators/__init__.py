"""DataFrame-to-DataFrame operators: views, reports, searches, integrity checks,
bulk changes, checkout, assistant text jobs, model inference and skew-safe ranking."""
