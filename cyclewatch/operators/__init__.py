"""DataFrame-to-DataFrame operators: orders, logs, status, retries and fleet views."""
