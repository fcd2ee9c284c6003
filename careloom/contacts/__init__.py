"""Agent contact analytics: volume, reasons, service levels and links to orders."""
