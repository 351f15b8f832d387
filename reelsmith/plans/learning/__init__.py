"""Machine learning jobs: imputation, record linkage and user preference prediction."""
