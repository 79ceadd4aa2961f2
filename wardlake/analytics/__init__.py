"""Revenue-cycle and care reports."""
