"""Models trained on lake data: popularity, segmentation, volume baselines and topics."""
