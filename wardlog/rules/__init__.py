"""Detection rules as plain DataFrame functions, shared by scheduled, replayed and live runs."""
