"""Machine learning: preprocessing, segmentation, classification, tuning and inference."""
