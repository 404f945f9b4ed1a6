-- uses: binned_pairs
SELECT zone_id, bin_no, bin_mid, n_pairs, mean AS mean_price FROM binned_pairs WHERE pair_name = 'renewables_price'
