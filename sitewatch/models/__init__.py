"""Models trained on warehouse data: site risk, match probability and supplier ranking."""
