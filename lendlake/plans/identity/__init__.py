"""Identity resolution across feeds: match keys, matching, merges and review queues."""
