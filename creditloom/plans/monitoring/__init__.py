"""Reports on the discrimination, calibration and stability of production risk scores."""
