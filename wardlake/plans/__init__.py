"""Jobs that build and maintain the bronze, silver, gold and audit layers."""
