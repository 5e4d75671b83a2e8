"""Generic, skew-resistant DataFrame operators, independent of the lake's data model."""
