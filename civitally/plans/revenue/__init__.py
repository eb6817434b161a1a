"""Reports on billing, receipts and duplicate payments."""
