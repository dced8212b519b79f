"""Reports on contents, accounts and subscription plans."""
