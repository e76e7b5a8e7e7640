-- uses: silver_features
SELECT * FROM silver_features
