"""Record calls as spans, and report on spans and traces."""
