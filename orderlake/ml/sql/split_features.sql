-- uses: features_base
SELECT *, if(date_key < DATE '2018-05-01', 'train', 'test') AS split FROM features_base
