"""Data quality check suites, quarantine handling, and audits of landing files and loads."""
