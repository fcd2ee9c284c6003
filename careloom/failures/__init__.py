"""Order failure analytics: fail rates, root causes, partner performance and cancellations."""
