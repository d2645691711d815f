"""Building blocks that several jobs share: XML scanning and skew-proof time ordering."""
