"""Data quality checks on raw records that flag potentially incorrect or incomplete documents."""
