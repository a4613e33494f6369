"""Multi-stage jobs: the monthly refresh and publishing the layers to the catalog."""
