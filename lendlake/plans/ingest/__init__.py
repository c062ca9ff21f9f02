"""Land raw deliveries and conform the bureau, fraud, screening and profile feeds."""
