-- uses: binned_pairs
SELECT zone_id, bin_no, bin_mid, n_pairs, mean AS mean_load FROM binned_pairs WHERE pair_name = 'load_temp'
