"""IFRS 9 staging and expected credit loss, and portfolio reports built on them."""
